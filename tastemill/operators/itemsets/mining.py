"""Frequent itemset mining.

Spark builds a projected database for each frequent item and recursively splits oversized ones by
another item until each fits in a task, as in parallel FP-growth (Li et al., 2008).

An item that occurs in every basket containing an itemset is a perfect extension: adding it leaves
the support unchanged. The search therefore emits only families, each made up of base `items` and
their `optional` perfect extensions, so the work does not double with each such item. Spark then
expands the families. A closed itemset is the largest member of its family and needs no expansion.

In addition to its baskets, each database has a header row with zero weight that stores the
`support` and the `optional` items of the prefix.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tastemill.functions.arrays import nth_subset
from tastemill.kernels.itemsets import mine_projection
from tastemill.operators.itemsets.baskets import compute_item_supports, make_baskets
from tastemill.operators.itemsets.masks import fits_in_bitmasks, project_bitmasks
from tastemill.operators.itemsets.projections import (
    merge_duplicate_rows,
    row_item_count,
    prune_items,
    build_projected_databases,
    extend_prefixes,
)
from tastemill.operators.overlap import (
    SET_PAIR,
    to_set_rows,
    find_overlapping_pairs,
    compute_set_sizes,
    with_set_sizes,
)
from tastemill.plans.groups import build_schema_ddl, stream_groups
from tastemill.plans.limits import MINING_CELLS
from tastemill.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from tastemill.plans.skew import replicate_with_ranks


def find_frequent_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return the frequent pairs `a` < `b` with the support of the pair and of each item."""
    item_baskets = to_set_rows(baskets, "item", "basket")
    sizes = materialize(
        compute_set_sizes(item_baskets).filter(col("size") >= min_support)
    )
    pairs = find_overlapping_pairs(
        materialize(item_baskets.join(sizes, "set_id", "left_semi")), min_support
    )
    return with_set_sizes(pairs, sizes).select(
        *SET_PAIR,
        col("n_common").alias("support"),
        col("size_a").alias("support_a"),
        col("size_b").alias("support_b"),
    )


def mine_frequent_itemsets(
    baskets: DataFrame, min_support: int | DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return all non-empty itemsets that meet `min_support`, as `items` and `support`.

    If `by` is given, each segment is mined independently, and `min_support` may be a DataFrame
    with a `min_support` value per segment.
    """
    families = mine_itemset_families(baskets, min_support, by)
    ranked = replicate_with_ranks(families, F.pow(2, size("optional")), "rank")
    items = sort_array(concat("items", nth_subset(col("optional"), col("rank"))))
    return ranked.select(*by, items.alias("items"), "support")


def mine_closed_itemsets(
    baskets: DataFrame, min_support: int | DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the frequent itemsets that have no superset with equal support, without enumerating
    the rest. `is_maximal` flags those with no frequent superset."""
    items = sort_array(concat("items", "optional")).alias("items")
    families = mine_itemset_families(baskets, min_support, by, closed=True)
    return families.select(*by, items, "support", "is_maximal")


def mine_itemset_families(
    baskets: DataFrame,
    min_support: int | DataFrame,
    by: Sequence[str] = (),
    closed: bool = False,
) -> DataFrame:
    """Return families covering each frequent itemset once or, if `closed`, one per closed itemset."""
    supports = compute_item_supports(baskets, by)
    if isinstance(min_support, DataFrame):
        supports = supports.join(min_support.select(*by, "min_support"), list(by))
    elif min_support >= 1:
        supports = supports.withColumn("min_support", lit(min_support))
    else:
        raise ValueError("min_support must be at least 1")
    frequent_items, metrics = materialize_with_metrics(
        supports.filter("support >= min_support"),
        n=count("*"),
        lowest=F.min("min_support"),
    )

    keys = [*by, "min_support"]
    if fits_in_bitmasks(frequent_items, metrics["n"], by):
        projected = project_bitmasks(baskets, frequent_items, by, whole=closed)
    else:
        frequent_rows = baskets.join(frequent_items, [*by, "item"])
        find_links = functools.partial(
            _find_frequent_links, frequent_rows, keys, metrics["lowest"]
        )
        projected = build_projected_databases(
            frequent_rows, metrics["n"], keys, find_links, whole=closed
        )
    singletons = frequent_items.withColumn("prefix", array("item"))
    headers = _build_header_rows(singletons, keys, F.slice("prefix", 1, 0))
    return _mine(headers.unionByName(projected, True), keys, closed).drop("min_support")


def estimate_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    sampled_support: int = 800,
) -> DataFrame:
    """Estimate frequent itemsets from a deterministic sample of whole baskets (Toivonen, 1996).

    The sampling rate scales the threshold to `sampled_support` baskets, so the sample does not grow
    with the data. At 800, a 25% error is more than six standard deviations from the mean.
    """
    sample_rate = min(1.0, sampled_support / min_support)
    uniform_hash = shiftrightunsigned(xxhash64(basket_col), 11) / float(1 << 53)
    sample = make_baskets(df.filter(uniform_hash < sample_rate), basket_col, item_col)
    itemsets = mine_frequent_itemsets(sample, min(min_support, sampled_support))
    return itemsets.select(
        "items", F.round(col("support") / sample_rate).cast("long").alias("support")
    )


def _find_frequent_links(
    kept: DataFrame,
    keys: Sequence[str],
    lowest_support: int,
    projected: DataFrame | None,
) -> DataFrame:
    """Return each segment's frequent pairs as the rarer `item` and its `partner`."""
    if projected is not None:
        pairs = projected.selectExpr(
            *keys, "prefix[0] AS item", "explode(tail) AS partner"
        )
        return pairs.groupBy(*pairs.columns).count().filter("count >= min_support")
    set_id = struct(*keys, "support", "item").alias("set_id")
    item_baskets = materialize(
        kept.select(set_id, struct(*keys, "basket").alias("element"))
    )
    return (
        find_overlapping_pairs(item_baskets, lowest_support)
        .filter(col("n_common") >= col("a.min_support"))
        .select(*[f"a.{key}" for key in keys], "a.item", col("b.item").alias("partner"))
    )


def _build_header_rows(
    prefixes: DataFrame, keys: Sequence[str], optional_items: Column
) -> DataFrame:
    empty_array = F.slice("prefix", 1, 0)
    headers = prefixes.select(
        *keys, "prefix", "support", optional_items.alias("optional")
    )
    return headers.withColumns(
        {"tail": empty_array, "passed": empty_array, "weight": lit(0)}
    )


def _mine(databases: DataFrame, keys: Sequence[str], closed: bool) -> DataFrame:
    """Mine the families of each projected database, first splitting any too large for one task."""
    database_keys = [*keys, "prefix"]
    cell_count = F.sum(row_item_count())
    max_cells = MINING_CELLS.of(databases)
    databases, metrics = materialize_with_metrics(
        databases.fillna({"support": 0}), cells=cell_count
    )
    if (metrics["cells"] or 0) <= max_cells:
        return _mine_in_tasks(databases, keys, closed)

    sizes = databases.groupBy(*database_keys).agg(cell_count.alias("cells"))
    oversized, n_oversized = materialize_with_count(
        sizes.filter(col("cells") > max_cells)
    )
    if not n_oversized:
        return _mine_in_tasks(databases, keys, closed)
    small_dbs, large_dbs = (
        databases.join(oversized, database_keys, how)
        for how in ("left_anti", "left_semi")
    )
    return _mine_in_tasks(small_dbs, keys, closed).unionByName(
        _split_and_mine(large_dbs, keys, closed)
    )


def _mine_in_tasks(
    databases: DataFrame, keys: Sequence[str], closed: bool
) -> DataFrame:
    schema_template = databases.withColumnRenamed("tail", "items")
    schema = build_schema_ddl(
        schema_template, [*keys, "items", "optional", "support"], "is_maximal boolean"
    )
    kernel = functools.partial(mine_projection, keys, closed)
    return stream_groups(databases, [*keys, "prefix"], kernel, schema)


def _split_and_mine(
    databases: DataFrame, keys: Sequence[str], closed: bool
) -> DataFrame:
    """Run one level of the search in Spark, then mine the databases of the extended prefixes."""
    database_keys = [*keys, "prefix"]
    headers = databases.filter("weight = 0").select(
        *database_keys, "support", "optional"
    )
    item_counts = materialize(
        databases.select("*", posexplode(concat("passed", "tail")).alias("at", "item"))
        .groupBy(
            *database_keys, "item", (col("at") < size("passed")).alias("is_passed")
        )
        .agg(F.sum("weight").alias("n"))
        .filter("n >= min_support")
        .join(headers, database_keys, "right")
    )
    is_perfect_extension = col("n") == col("support")
    families = materialize(
        item_counts.groupBy(*database_keys, "support", "optional")
        .agg(
            collect_list(when(is_perfect_extension, col("item"))).alias("perfect"),
            collect_list(when(~is_perfect_extension, col("item"))).alias("useful"),
            count_if(is_perfect_extension & col("is_passed")).alias("n_missed"),
        )
        .filter("n_missed = 0")
        .withColumn("optional", concat("optional", "perfect"))
    )
    child_prefixes = (
        item_counts.filter(~is_perfect_extension & ~col("is_passed"))
        .select(*database_keys, "item", col("n").alias("support"))
        .join(families.select(*database_keys, "optional"), database_keys)
        .withColumn("prefix", concat("prefix", array("item")))
    )
    baskets = databases.drop("support", "optional").join(
        families[*database_keys, "useful"], database_keys
    )
    child_dbs = merge_duplicate_rows(extend_prefixes(prune_items(baskets), closed))
    child_dbs = _build_header_rows(child_prefixes, keys, col("optional")).unionByName(
        child_dbs, True
    )
    is_maximal = (lit(closed) & (size("useful") == 0)).alias("is_maximal")
    parent_families = families.select(
        *keys, col("prefix").alias("items"), "optional", "support", is_maximal
    )
    return parent_families.unionByName(_mine(child_dbs, keys, closed))
