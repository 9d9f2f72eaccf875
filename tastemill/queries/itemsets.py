"""Frequent itemset queries on the movies and users in `star_ratings`.

Baskets include every rated user-movie pair, regardless of the rating value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from tastemill.functions.text import format_ids
from tastemill.jobs.itemsets import CASES, mine_long_movie_patterns
from tastemill.operators.itemsets import rules
from tastemill.operators.itemsets.baskets import (
    RelativeSupport,
    format_baskets,
    count_baskets,
    compute_item_supports,
    make_baskets,
)
from tastemill.operators.itemsets.candidates import (
    find_son_candidates,
    count_candidates,
    generate_next_candidates,
    mine_son_itemsets,
)
from tastemill.operators.itemsets.mining import (
    mine_closed_itemsets,
    mine_frequent_itemsets,
    find_frequent_pairs,
    estimate_frequent_itemsets,
)
from tastemill.operators.itemsets.report import (
    build_itemset_lines,
    listed,
    write_report,
)
from tastemill.operators.means import GENDERS
from tastemill.plans.scratch import materialize, scratch_path
from tastemill.plans.skew import join_by_size
from tastemill.sources.tables import load_table

MIN_SUPPORT = 20
MOVIE_SET_SUPPORT = RelativeSupport(percent=1, floor=MIN_SUPPORT)
SEGMENT_SUPPORT = RelativeSupport(percent=2, floor=MIN_SUPPORT)


def _load_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [load_table(spark, folder, name) for name in ("viewers", "star_ratings")]


def _load_male_baskets(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Return the male users' movie baskets and the basket count."""
    baskets = CASES[1].baskets(*_load_inputs(spark, folder))
    return baskets, count_baskets(baskets)


def _mine_movie_itemsets(baskets: DataFrame, n_baskets: int) -> DataFrame:
    return materialize(
        mine_frequent_itemsets(baskets, MOVIE_SET_SUPPORT.count(n_baskets))
    )


def _mine_viewer_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return mine_frequent_itemsets(
        CASES[2].baskets(*_load_inputs(spark, folder)), MIN_SUPPORT
    )


def _load_all_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return make_baskets(
        load_table(spark, folder, "star_ratings"), "user_id", "movie_id"
    )


def _mining_sql(baskets_sql: str, threshold: str) -> str:
    """Build CTEs mining `frequent` (segment, items, support) from the `baskets_sql` query.

    The query must return (segment, basket, item). `threshold` is a SQL expression for the minimum
    support, in terms of a segment's `n_baskets`.
    """
    return f"""RECURSIVE baskets (segment, basket, item) AS ({baskets_sql}),
sizes AS (SELECT segment, count(DISTINCT basket) AS n_baskets FROM baskets GROUP BY ALL),
thresholds AS (SELECT *, {threshold} AS threshold FROM sizes),
kept AS (
    SELECT * FROM baskets JOIN thresholds USING (segment)
    QUALIFY count(*) OVER (PARTITION BY segment, item) >= threshold),
held AS (
    SELECT segment, basket, [item] AS items FROM kept
    UNION ALL
    SELECT segment, basket, list_append(items, item) FROM held JOIN kept USING (segment, basket)
    WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY segment, items, item) >= threshold),
frequent AS (SELECT segment, items, count(*) AS support FROM held GROUP BY ALL)"""


_MALE_ROWS = "FROM star_ratings JOIN viewers USING (user_id) WHERE gender = 'M'"
_MALE_THRESHOLD = (
    f"(SELECT greatest(20, (count(DISTINCT user_id) + 99) // 100) {_MALE_ROWS})"
)
_MALE_MINING = _mining_sql(
    f"SELECT DISTINCT 0, user_id, movie_id {_MALE_ROWS}", _MALE_THRESHOLD
)
_FEMALE_MINING = _mining_sql(
    """SELECT DISTINCT 0, movie_id, user_id
    FROM star_ratings JOIN viewers USING (user_id) WHERE gender = 'F'""",
    "20",
)
_RULES = """rules AS (
    SELECT part.items AS antecedent, single.items[1] AS consequent, whole.support,
        whole.support / part.support AS confidence,
        confidence / (single.support / (SELECT n_baskets FROM sizes)) AS lift
    FROM frequent part
    JOIN frequent single ON len(single.items) = 1
    JOIN frequent whole ON whole.items = list_sort(part.items || single.items)
    WHERE confidence >= 0.5)"""
_PAIRS = """rated AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n
    FROM (SELECT DISTINCT user_id, movie_id FROM star_ratings) QUALIFY n >= 20),
pairs AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS support,
        a.n AS support_a, b.n AS support_b
    FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    GROUP BY ALL HAVING support >= 20)"""


def frequent_movie_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine movie itemsets rated by at least 1% of male users, with a minimum support of 20."""
    return listed(_mine_movie_itemsets(*_load_male_baskets(spark, folder)), "movie_ids")


FREQUENT_MOVIE_SETS_SQL = f"""
WITH {_MALE_MINING}
SELECT array_to_string(items, ',') AS movie_ids, len(items)::INT AS set_size, support
FROM frequent"""


def frequent_viewer_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine sets of female users with at least 20 rated movies in common."""
    return listed(_mine_viewer_itemsets(spark, folder), "user_ids")


FREQUENT_VIEWER_SETS_SQL = f"""
WITH {_FEMALE_MINING}
SELECT array_to_string(items, ',') AS user_ids, len(items)::INT AS set_size, support
FROM frequent"""


def viewer_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each male user's movie basket, before and after pruning infrequent movies."""
    baskets, n_baskets = _load_male_baskets(spark, folder)
    formatted_baskets = format_baskets(baskets, MOVIE_SET_SUPPORT.count(n_baskets))
    return formatted_baskets.toDF(
        "user_id", "n_movies", "movie_ids", "frequent_movie_ids"
    )


VIEWER_BASKETS_SQL = f"""
SELECT user_id, count(*) AS n_movies, string_agg(movie_id, ',' ORDER BY movie_id) AS movie_ids,
    string_agg(movie_id, ',' ORDER BY movie_id) FILTER (support >= {_MALE_THRESHOLD})
        AS frequent_movie_ids
FROM (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS support
    FROM (SELECT DISTINCT user_id, movie_id {_MALE_ROWS}))
GROUP BY user_id"""


def frequent_movie_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find movie pairs co-rated by at least 20 users."""
    pairs = find_frequent_pairs(_load_all_baskets(spark, folder), MIN_SUPPORT)
    return pairs.withColumnsRenamed({"a": "movie_a", "b": "movie_b"})


FREQUENT_MOVIE_PAIRS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs"


def candidate_triple_supports(spark: SparkSession, folder: str) -> DataFrame:
    """Count support over all baskets for movie triples whose three pairs are all frequent."""
    baskets = _load_all_baskets(spark, folder)
    pairs = find_frequent_pairs(baskets, MIN_SUPPORT).select(
        array("a", "b").alias("items")
    )
    triples = generate_next_candidates(
        materialize(pairs), 2, compute_item_supports(baskets)
    )
    return count_candidates(baskets, triples).select(
        *[col("items")[i].alias(f"movie_{suffix}") for i, suffix in enumerate("abc")],
        "support",
        (col("support") >= MIN_SUPPORT).alias("is_frequent"),
    )


CANDIDATE_TRIPLE_SUPPORTS_SQL = f"""
WITH {_PAIRS},
raters AS (SELECT movie_id, list(user_id) AS users FROM rated GROUP BY ALL)
SELECT ab.movie_a, ab.movie_b, bc.movie_b AS movie_c,
    len(list_intersect(list_intersect(a.users, b.users), c.users)) AS support,
    len(list_intersect(list_intersect(a.users, b.users), c.users)) >= 20 AS is_frequent
FROM pairs ab
JOIN pairs bc ON bc.movie_a = ab.movie_b
JOIN pairs ac ON ac.movie_a = ab.movie_a AND ac.movie_b = bc.movie_b
JOIN raters a ON a.movie_id = ab.movie_a
JOIN raters b ON b.movie_id = ab.movie_b
JOIN raters c ON c.movie_id = bc.movie_b"""


def chunk_candidate_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return SON candidates with their global support. A candidate is an itemset that is locally
    frequent in at least one of four chunks of the male users' baskets."""
    baskets, n_baskets = _load_male_baskets(spark, folder)
    min_support = MOVIE_SET_SUPPORT.count(n_baskets)
    candidates = find_son_candidates(baskets, min_support, n_chunks=4)
    return count_candidates(baskets, candidates).select(
        format_ids("items").alias("movie_ids"),
        "n_chunks",
        "support",
        (col("support") >= min_support).alias("is_frequent"),
    )


_CHUNK_MINING = _mining_sql(
    f"SELECT DISTINCT (user_id % 4 + 4) % 4, user_id, movie_id {_MALE_ROWS}",
    f"({_MALE_THRESHOLD} * n_baskets - 1) // sum(n_baskets) OVER () + 1",
)
CHUNK_CANDIDATE_SETS_SQL = f"""
WITH {_CHUNK_MINING},
candidates AS (SELECT items, count(*)::INT AS n_chunks FROM frequent GROUP BY ALL),
holders AS (
    SELECT items, n_chunks, basket
    FROM (SELECT *, unnest(items) AS item FROM candidates) JOIN baskets USING (item)
    GROUP BY ALL HAVING count(*) = len(items))
SELECT array_to_string(items, ',') AS movie_ids, n_chunks, count(*) AS support,
    count(*) >= {_MALE_THRESHOLD} AS is_frequent
FROM holders GROUP BY items, n_chunks"""


def two_pass_movie_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine the same itemsets as `frequent_movie_sets` using the two-pass SON algorithm."""
    baskets, n_baskets = _load_male_baskets(spark, folder)
    itemsets = mine_son_itemsets(
        baskets, MOVIE_SET_SUPPORT.count(n_baskets), n_chunks=4
    )
    return listed(itemsets, "movie_ids")


TWO_PASS_MOVIE_SETS_SQL = FREQUENT_MOVIE_SETS_SQL


def itemset_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the frequent itemset reports for movies (case 1) and viewers (case 2)."""
    itemsets_by_case = {
        1: _mine_movie_itemsets(*_load_male_baskets(spark, folder)),
        2: materialize(_mine_viewer_itemsets(spark, folder)),
    }
    for itemsets in itemsets_by_case.values():
        write_report(itemsets, scratch_path(spark, "report"))
    movie_lines, viewer_lines = (
        build_itemset_lines(itemsets).select(lit(case_no).alias("case_no"), "*")
        for case_no, itemsets in itemsets_by_case.items()
    )
    return movie_lines.unionByName(viewer_lines)


ITEMSET_REPORT_SQL = " UNION ALL ".join(
    f"""(
WITH {mining_ctes}
SELECT {case_no} AS case_no, len(items)::INT AS set_size, count(*) AS n_sets,
    string_agg('(' || array_to_string(items, ', ') || ')', ', ' ORDER BY items) AS line
FROM frequent GROUP BY ALL)"""
    for case_no, mining_ctes in ((1, _MALE_MINING), (2, _FEMALE_MINING))
)


def closed_movie_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine closed frequent movie itemsets and flag those that are maximal."""
    baskets, n_baskets = _load_male_baskets(spark, folder)
    return listed(
        mine_closed_itemsets(baskets, MOVIE_SET_SUPPORT.count(n_baskets)), "movie_ids"
    )


CLOSED_MOVIE_SETS_SQL = f"""
WITH {_MALE_MINING}
SELECT array_to_string(own.items, ',') AS movie_ids, len(own.items)::INT AS set_size, own.support,
    count(larger.items) = 0 AS is_maximal
FROM frequent own
LEFT JOIN frequent larger
    ON len(larger.items) > len(own.items) AND list_has_all(larger.items, own.items)
GROUP BY own.items, own.support HAVING coalesce(max(larger.support), 0) < own.support"""


def shared_movie_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return closed itemsets of at least 15 movies rated by at least three users,
    along with their supporting users."""
    ratings = load_table(spark, folder, "star_ratings")
    return mine_long_movie_patterns(
        spark, ratings, 15, 3, scratch_path(spark, "patterns")
    )


def surprising_movie_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each frequent movie itemset's minimum lift over all splits into two subsets."""
    baskets, n_baskets = _load_male_baskets(spark, folder)
    lift_scores = rules.compute_itemset_lift(
        _mine_movie_itemsets(baskets, n_baskets), n_baskets
    )
    return lift_scores.select(
        format_ids("items").alias("movie_ids"), *lift_scores.columns[1:]
    )


SURPRISING_MOVIE_SETS_SQL = f"""
WITH {_MALE_MINING}
SELECT array_to_string(whole.items, ',') AS movie_ids, whole.support,
    max(part.support * rest.support) / (SELECT n_baskets FROM sizes) AS expected_support,
    whole.support / max(part.support * rest.support) * (SELECT n_baskets FROM sizes) AS lift
FROM frequent part
JOIN frequent rest ON part.items[1] < rest.items[1]
JOIN frequent whole ON whole.items = list_sort(part.items || rest.items)
GROUP BY whole.items, whole.support"""


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Generate association rules with at least 50% confidence from the male users' baskets."""
    baskets, n_baskets = _load_male_baskets(spark, folder)
    movie_rules = rules.association_rules(
        _mine_movie_itemsets(baskets, n_baskets), n_baskets
    )
    return movie_rules.withColumn("antecedent", format_ids("antecedent"))


ASSOCIATION_RULES_SQL = f"""
WITH {_MALE_MINING}, {_RULES}
SELECT * REPLACE (array_to_string(antecedent, ',') AS antecedent) FROM rules"""


def rule_based_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to three unrated movies per male user, ranked by matching rule confidence."""
    baskets, n_baskets = _load_male_baskets(spark, folder)
    itemsets = _mine_movie_itemsets(baskets, n_baskets)
    return (
        rules.recommend_items(
            baskets, itemsets, rules.association_rules(itemsets, n_baskets)
        )
        .select("basket", "rank", "item", "confidence")
        .toDF("user_id", "suggestion_rank", "movie_id", "confidence")
    )


RULE_BASED_SUGGESTIONS_SQL = f"""
WITH {_MALE_MINING}, {_RULES},
offers AS (
    SELECT basket, consequent AS item, max(confidence) AS confidence
    FROM held JOIN rules ON items = antecedent GROUP BY ALL)
SELECT basket AS user_id,
    row_number() OVER (PARTITION BY basket ORDER BY confidence DESC, item)::INT AS suggestion_rank,
    item AS movie_id, confidence
FROM offers ANTI JOIN baskets USING (basket, item) QUALIFY suggestion_rank <= 3"""


def frequent_sets_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Mine frequent movie itemsets by gender and age band, with 2% minimum support per segment."""
    viewers, ratings = _load_inputs(spark, folder)
    segment_columns = ["gender", "age"]
    valid_viewers = viewers.filter(
        col("gender").isin(*GENDERS) & col("age").isNotNull()
    )
    viewer_ratings = join_by_size(ratings, valid_viewers, "user_id")
    baskets = make_baskets(viewer_ratings, "user_id", "movie_id", segment_columns)
    thresholds = SEGMENT_SUPPORT.per_segment(baskets, segment_columns)
    return (
        mine_frequent_itemsets(baskets, thresholds, segment_columns)
        .join(thresholds, segment_columns)
        .select(
            *segment_columns,
            format_ids("items").alias("movie_ids"),
            "support",
            "n_baskets",
        )
    )


_SEGMENT_MINING = _mining_sql(
    """SELECT DISTINCT {'gender': gender, 'age': age}, user_id, movie_id
    FROM star_ratings JOIN viewers USING (user_id)
    WHERE gender IN ('F', 'M') AND age IS NOT NULL""",
    "greatest(20, (2 * n_baskets + 99) // 100)",
)
FREQUENT_SETS_BY_SEGMENT_SQL = f"""
WITH {_SEGMENT_MINING}
SELECT segment.gender, segment.age, array_to_string(items, ',') AS movie_ids, support, n_baskets
FROM frequent JOIN sizes USING (segment)"""


def approx_frequent_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate frequent movie itemsets and their support from a sample of baskets."""
    viewers, ratings = _load_inputs(spark, folder)
    case = CASES[1]
    n_baskets = case.rows(viewers, ratings.select("user_id").distinct()).count()
    itemsets = estimate_frequent_itemsets(
        case.rows(viewers, ratings),
        case.basket,
        case.item,
        MOVIE_SET_SUPPORT.count(n_baskets),
    )
    return itemsets.select(format_ids("items"), "support").toDF(
        "movie_ids", "approx_support"
    )
