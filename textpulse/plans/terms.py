"""Named sound-alike queries over the ordered term list (``term_list``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textpulse.operators import terms
from textpulse.plans.oracle_sql import soundex_sql
from textpulse.sources.tables import read_table

CODED = f"""coded AS (
  SELECT term_id, term, {soundex_sql('term')} AS code FROM term_list WHERE term IS NOT NULL
),
firsts AS (SELECT code, min(term_id) AS first_id FROM coded WHERE code <> '' GROUP BY code)"""


def coded_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.term_codes(read_table(spark, tables_dir, "term_list"))


TERM_PHONETIC_KEYS_SQL = f"WITH {CODED} SELECT term_id, term, code FROM coded"


def term_phonetic_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soundex code of every non-null entry of the term list."""
    return coded_terms(spark, tables_dir)


PHONETIC_LINKS_SQL = f"""WITH {CODED}
SELECT f.first_id, t.term AS first_term, c.term_id, c.term
FROM coded c JOIN firsts f USING (code) JOIN coded t ON t.term_id = f.first_id
WHERE c.term_id <> f.first_id"""


def phonetic_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term linked to the earliest earlier term that sounds alike."""
    return terms.sound_alike_links(coded_terms(spark, tables_dir))


PHONETIC_DEDUP_SQL = f"""WITH {CODED}
SELECT c.term_id, c.term, c.code FROM coded c LEFT JOIN firsts f USING (code)
WHERE c.code = '' OR c.term_id = f.first_id"""


def phonetic_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms with no earlier sound-alike."""
    return terms.sound_alike_survivors(coded_terms(spark, tables_dir))


PHONETIC_CLUSTERS_SQL = f"""WITH {CODED}
SELECT code, string_agg(term, '/' ORDER BY term_id) AS members, count(*) AS n_terms
FROM coded GROUP BY code"""


def phonetic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of each sound-alike group in list order."""
    return terms.sound_alike_clusters(coded_terms(spark, tables_dir)).select(
        "code", "members", "n_terms"
    )


TERM_MATCHING_JOB_SQL = f"""WITH {CODED}
SELECT code, first(term ORDER BY term_id) AS survivor,
       string_agg(term, '/' ORDER BY term_id) AS members, count(*) AS n_terms
FROM coded GROUP BY code"""


def term_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sound-alike group: the surviving earliest term and all members in order."""
    return terms.sound_alike_clusters(coded_terms(spark, tables_dir)).select(
        "code", "survivor", "members", "n_terms"
    )
