"""Co-occurrence jobs over career records: which organisations appear in the same person's career."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import cooccurrence as co
from corpusflow.sources.tables import read_table


def cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.cooccurrence_pairs(read_table(spark, data_dir, "careers"))


def all_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.all_pair_counts(read_table(spark, data_dir, "careers"))


def cooccurrence_query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.count_pair_queries(read_table(spark, data_dir, "careers"), read_table(spark, data_dir, "pair_requests"))


def related_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who worked here also worked there: ten organisations for each, those that share its people most beyond chance."""
    found = co.related_items(read_table(spark, data_dir, "careers"))
    return found.select(F.col("item").alias("org"), "rank", "related", F.col("n").alias("people"), "score")


_ITEMS = """
rows AS (SELECT row_number() OVER () AS rid, person_id,
                coalesce(list_filter(list_transform(positions, lambda p: p.org), lambda x: x IS NOT NULL), []) AS items
         FROM careers),
flat AS (SELECT rid, person_id, unnest(items) AS item FROM rows),
cnt AS (SELECT rid, item, count(*) AS c FROM flat GROUP BY rid, item)"""

COOCCURRENCE_PAIRS_SQL = f"""WITH {_ITEMS}
SELECT a.person_id, a.item AS item1, b.item AS item2
FROM (SELECT rid, person_id, unnest(items) AS item FROM rows) a
JOIN (SELECT rid, unnest(items) AS item FROM rows) b ON a.rid = b.rid"""
ALL_PAIR_COUNTS_SQL = f"""WITH {_ITEMS}
SELECT a.item AS item1, b.item AS item2, sum(a.c * b.c)::BIGINT AS n
FROM cnt a JOIN cnt b ON a.rid = b.rid GROUP BY 1, 2"""
COOCCURRENCE_QUERY_COUNTS_SQL = f"""WITH {_ITEMS},
q AS (SELECT item1, item2 FROM pair_requests WHERE item1 IS NOT NULL AND item2 IS NOT NULL)
SELECT q.item1, q.item2, sum(a.c * b.c)::BIGINT AS n
FROM q JOIN cnt a ON a.item = q.item1 JOIN cnt b ON b.rid = a.rid AND b.item = q.item2
GROUP BY 1, 2 HAVING sum(a.c * b.c) > 0"""
RELATED_ORGANISATIONS_SQL = """
WITH held AS (SELECT DISTINCT person_id, p.org AS org FROM (SELECT person_id, unnest(positions) AS p FROM careers) WHERE p.org IS NOT NULL),
t AS (SELECT count(DISTINCT person_id)::DOUBLE AS t FROM held),
one AS (SELECT org, count(*)::DOUBLE AS n FROM held GROUP BY org),
two AS (SELECT a.org AS a, b.org AS b, count(*)::DOUBLE AS n FROM held a JOIN held b ON a.person_id = b.person_id AND a.org <> b.org GROUP BY ALL),
c AS (SELECT a, b, two.n AS n, unnest([
        {'k': two.n, 'r': x.n, 'c': y.n}, {'k': x.n - two.n, 'r': x.n, 'c': t - y.n},
        {'k': y.n - two.n, 'r': t - x.n, 'c': y.n}, {'k': t - x.n - y.n + two.n, 'r': t - x.n, 'c': t - y.n}]) AS cell, t
      FROM two JOIN one x ON x.org = a JOIN one y ON y.org = b, t WHERE two.n * t > x.n * y.n),
s AS (SELECT a, b, n, 2 * sum(CASE WHEN cell.k > 0 THEN cell.k * ln(cell.k * t / (cell.r * cell.c)) ELSE 0 END) AS score FROM c GROUP BY ALL)
SELECT a AS org, row_number() OVER (PARTITION BY a ORDER BY round(score, 6) DESC, b)::INT AS rank, b AS related, n::BIGINT AS people, score
FROM s QUALIFY rank <= 10"""
