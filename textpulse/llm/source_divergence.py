"""How the wording of a corpus differs between its sources, language by language.

Every source and the language as a whole give each of the language's terms a share of
``SHARE_UNITS`` parts, with one added occurrence per term. The divergence of a share p from
a share q is ``(p - q)**2 div q``, in whole numbers.

Most terms are rare, so few pairs of counts cover very many terms. A source's terms are
grouped into cells of equal (count in the source, count in the language); the divergence is
computed per cell, cells of equal value are merged, and the running number of terms tells
which cells reach the report. Only their terms are then put in order. Pairs of sources are
compared over the distinct rows of counts in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.llm.term_counts import term_counts
from textpulse.llm.words import WORD_BYTES
from textpulse.session import run_dir

SHARE_UNITS = 1_000_000_000
#: Terms are runs of letters and of all non-ASCII characters; digits end them.
LETTER_BYTES = bytes(32 if 48 <= byte <= 57 else kept for byte, kept in enumerate(WORD_BYTES))
#: Rows of counts that are compared at a time.
ROWS = 4096


def share(n: str, total: str, terms: str) -> Column:
    """1 plus the share of a term that occurs ``n`` times among ``total`` occurrences of all terms."""
    return F.expr(f"1 + (cast({n} + 1 AS DECIMAL(20, 0)) * {SHARE_UNITS}) div ({total} + {terms})")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays: exact, digit by digit, for totals up to 10**16."""
    whole, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def compare_sources(docs: DataFrame, top: int = 200, min_docs: int = 3) -> DataFrame:
    """Rank, per language and source, the other sources by divergence and the source's typical terms.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty texts. A language
    keeps the terms found in at least ``min_docs`` of its documents. Returns ``lang,
    source, part, item, value, rank``. In part ``pair``, item is each other source of the
    language and value the sum of divergences over all kept terms. In part ``term``, item
    is a term that the source uses more than the language, up to rank ``top``. Equal values
    are ranked by item. Sources without any kept term are compared too; no documents give
    no rows.

    The report has a row per pair of sources, so the list of sources, far shorter, may pass
    through the driver. Nothing else does.
    """
    spark = docs.sparkSession
    filled = docs.select(*(F.coalesce(docs[name], F.lit("")).alias(name) for name in ("lang", "source", "text")))
    folder = run_dir(spark, "source-divergence")
    by_source = term_counts(filled, ["lang", "source"], characters=LETTER_BYTES)
    counts = F.sort_array(F.collect_list(F.struct("source", F.when(F.col("term").isNull(), 0).otherwise(F.col("n")).alias("n"))))
    by_source.groupBy("lang", "term").agg(
        counts.alias("counts"), F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")
    ).where(F.col("term").isNull() | (F.col("docs") >= min_docs)).drop("docs").write.parquet(folder)
    terms = spark.read.parquet(folder)
    kept = terms.where("term IS NOT NULL")

    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    sources = (
        terms.select("lang", F.explode("counts").alias("c"))
        .groupBy("lang", F.col("c.source").alias("source"))
        .agg(F.sum("c.n").alias("total"))
        .join(sizes, "lang", "left")
        .fillna(0, ["n_terms", "lang_total"])
    )
    totals = spark.createDataFrame(rows := sources.orderBy("lang", "source").collect(), sources.schema)
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(kept, rows).withColumn("rank", F.row_number().over(ranked))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("part", F.lit("pair")).select(*columns)
        .unionByName(typical_terms(kept, totals, top).withColumn("part", F.lit("term")).select(*columns))
    )


def typical_terms(kept: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """``lang, source, item, value, rank``: terms with the highest divergence from their language."""
    group = ["lang", "source"]
    found = kept.select("lang", "term", "lang_n", F.explode("counts").alias("c")).select(
        "lang", "c.source", "term", "c.n", "lang_n"
    )
    cells = (
        found.groupBy(*group, "n", "lang_n").agg(F.count(F.lit(1)).alias("terms"))
        .join(F.broadcast(totals), group)
        .withColumn("p", share("n", "total", "n_terms"))
        .withColumn("q", share("lang_n", "lang_total", "n_terms"))
        .where("p > q")
        .withColumn("value", F.expr("((p - q) * (p - q)) div q"))
    )
    # A value has at least one term, so the best ``top`` values hold all ranks up to ``top``.
    best = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = (
        cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= top)
        .withColumn("above", F.sum("terms").over(best.rowsBetween(Window.unboundedPreceding, -1)))
        .select(*group, "value", F.coalesce("above", F.lit(0)).alias("above"))
        .where(F.col("above") < top)
    )
    reported = cells.join(values, [*group, "value"]).select(*group, "n", "lang_n", "value", "above")
    in_order = Window.partitionBy(*group, "value").orderBy("term")
    return (
        found.join(reported, [*group, "n", "lang_n"])
        .withColumn("place", F.row_number().over(in_order))
        .where(F.col("place") <= top)
        .select(*group, F.col("term").alias("item"), "value", (F.col("above") + F.col("place")).cast("int").alias("rank"))
        .where(F.col("rank") <= top)
    )


def source_pairs(kept: DataFrame, totals: list) -> DataFrame:
    """``lang, source, item, value``: every pair of sources of a language and its divergence."""
    spark = kept.sparkSession
    places: dict[str, dict[str, int]] = {}
    sizes: dict[str, list[int]] = {}
    for row in totals:
        own = places.setdefault(row["lang"], {})
        own[row["source"]] = len(own)
        sizes.setdefault(row["lang"], []).append(row["total"] + row["n_terms"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                by_lang: dict[str, list] = {}
                for lang, counts, terms in zip(*(column.to_pylist() for column in batch.slice(at, ROWS).columns)):
                    by_lang.setdefault(lang, []).append((counts, terms))
                for lang, rows in by_lang.items():
                    place = places[lang]
                    table = np.zeros((len(rows), len(place)), np.int64)
                    for line, (counts, _) in zip(table, rows):
                        for count in counts:
                            line[place[count["source"]]] = count["n"]
                    p, terms = shares(table, np.array(sizes[lang])), np.array([n for _, n in rows])
                    total = sums.setdefault(lang, np.zeros((len(place), len(place)), np.int64))
                    for own in range(len(place)):
                        apart = p[:, own, None] - p
                        total[own] += terms @ (apart * apart // p)
        for lang, total in sums.items():
            names = list(places[lang])
            columns = [[lang] * total.size, np.repeat(names, len(names)).tolist(), names * len(names), total.ravel()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["lang", "source", "item", "value"])

    schema = "lang string, source string, item string, value long"
    alike = kept.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("terms"))
    sources = spark.createDataFrame([(row["lang"], row["source"]) for row in totals], "lang string, source string")
    no_terms = sources.join(sources.withColumnRenamed("source", "item"), "lang").withColumn("value", F.lit(0).cast("long"))
    return (
        alike.mapInArrow(compare, schema)
        .unionByName(no_terms)
        .where("source <> item")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
