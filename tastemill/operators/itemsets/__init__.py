"""Frequent itemset mining and derived results.

Baskets are a materialized table of distinct `basket` and `item` rows. An itemset's support is the
number of baskets that contain all of its items. Itemsets are ascending arrays in the `items` column.
"""
