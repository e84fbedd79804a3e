"""Quality rules: fixed limits first, then robust multivariate outliers.

Statistics are counted once over the whole texts. For each language and source
a minimum-covariance-determinant estimate says where most documents lie and how
they spread, without being drawn towards the odd ones: the closest share of the
documents gives a new centre and covariance, again and again. Small groups are
judged by the estimate for their whole language, or for all documents. Documents too far
out by Mahalanobis distance are rejected. All of it is DataFrame work; only one
row for each group travels back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
INK = r"[^\x20\x09-\x0D]"
#: Groups with fewer documents are judged with all of their language, or with all.
LEAST = 200
#: Share of the documents that the estimate rests on, and the number of its steps.
CORE, STEPS = 0.75, 4
#: The least standard deviation in each dimension, as many texts agree exactly in some.
#: With the last, two fifths of repeated words are too many among texts that repeat none.
LEAST_SPREAD = (0.1, 0.05, 0.15, 0.11)
#: Squared distances in four dimensions: the median, and what one clean document in a million exceeds.
MEDIAN, FARTHEST = 3.357, 33.4


def count_text(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every whole text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(INK))
    counted = docs.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id", "lang", "source",
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    windows = F.when(
        F.size("words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
        ),
    )
    counted = counted.select(
        "doc_id", "lang", "source", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Sorted by window, the places of equal ones stand side by side. Most texts repeat none.
    ordered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))),
    )
    counted = counted.withColumn("windows", ordered)
    repeated = F.filter(
        "windows",
        lambda x, i: (x["w"] == F.get("windows", i + 1)["w"]) | ((i > 0) & (x["w"] == F.get("windows", i - 1)["w"])),
    )
    places = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return counted.withColumn(
        "n_repeat_words", F.coalesce(F.size(F.array_distinct(places)), F.lit(0)).cast("long")
    ).drop("windows")


def _vector() -> list[Column]:
    """Word length, and shares of symbols, repeated lines and repeated words, made less skewed."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log(F.greatest("word_chars", F.lit(1)) / words),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_dup_lines") + F.log1p(words))),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


SIDES = range(4)


def _factored(estimate: DataFrame) -> DataFrame:
    """Replace each group's covariance c00..c33 by its Cholesky factor l00..l33, and write the table.

    Read back, the factor is a number in the distance of every document, not a
    formula of growing length.
    """
    for i in SIDES:
        for j in range(i + 1):
            rest = F.col(f"c{j}{i}") + F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            estimate = estimate.withColumn(
                f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}")
            )
    return stored(estimate.drop(*(f"c{i}{j}" for i in SIDES for j in SIDES)))


def _distance(points: DataFrame) -> DataFrame:
    """Add d2, the squared distance of x0..x3 from the centre m0..m3 under the factor l00..l33."""
    scaled: list[Column] = []
    for i in SIDES:
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * scaled[j]
        scaled.append(rest / F.col(f"l{i}{i}"))
    return points.withColumn("d2", sum((z * z for z in scaled[1:]), scaled[0] * scaled[0]))


def robust_estimates(points: DataFrame) -> DataFrame:
    """Centre, covariance and unit of distance for each group of points (grouping, x0..x3)."""
    middle = points.groupBy("grouping").agg(*(F.percentile_approx(f"x{i}", F.lit(0.5)).alias(f"m{i}") for i in SIDES))
    spread = points.join(middle, "grouping").groupBy("grouping").agg(
        *(F.first(f"m{i}").alias(f"m{i}") for i in SIDES),
        *((F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"m{i}")), F.lit(0.5)) * 1.4826).alias(f"s{i}") for i in SIDES),
    )
    estimate = spread.select(
        "grouping", *(f"m{i}" for i in SIDES),
        *((F.col(f"s{i}") * F.col(f"s{i}") if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in SIDES for j in SIDES if i <= j),
    )
    for _ in range(STEPS):
        apart = _distance(points.join(_factored(estimate), "grouping")).select("grouping", *(f"x{i}" for i in SIDES), "d2")
        edge = apart.groupBy("grouping").agg(F.percentile_approx("d2", F.lit(CORE)).alias("edge"))
        core = apart.join(edge, "grouping").filter("d2 <= edge")
        estimate = core.groupBy("grouping").agg(
            *(F.avg(f"x{i}").alias(f"m{i}") for i in SIDES),
            *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in SIDES for j in SIDES if i <= j),
        )
    estimate = _factored(estimate)
    unit = _distance(points.join(estimate, "grouping")).groupBy("grouping").agg(
        F.greatest(F.percentile_approx("d2", F.lit(0.5)) / MEDIAN, F.lit(1.0)).alias("unit")
    )
    return stored(estimate.join(unit, "grouping"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document of docs (doc_id, lang, source, text).

    base_failed marks texts of fewer than 50 words and those with more than half
    of their words in repeated three-word runs. The others are kept unless they
    lie too far from the rest of their language and source, or of their whole
    language or all documents where those are too few. Null languages and
    sources form groups of their own; repeated rows are judged alike; an empty
    table gives an empty result.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and distance (null where base_failed).
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = count_text(docs).withColumn("base_failed", failed)
    named = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(f"{c}_key") for c in ("lang", "source")]
    judged = stored(counts.select("*", *named, *(x.alias(f"x{i}") for i, x in enumerate(_vector()))))
    sizes = judged.filter("NOT base_failed").groupBy("lang_key", "source_key").count()
    languages = sizes.groupBy("lang_key").agg(F.sum("count").alias("lang_count"))
    grouping = F.when(F.col("count") >= LEAST, F.concat("lang_key", F.lit("\n"), "source_key")).when(F.col("lang_count") >= LEAST, F.col("lang_key")).otherwise("*")
    groupings = stored(sizes.join(languages, "lang_key").select("lang_key", "source_key", grouping.alias("grouping")))
    # A wider grouping that some documents are judged with is estimated from all that belong to it.
    wider = F.array(F.concat("lang_key", F.lit("\n"), "source_key"), F.col("lang_key"), F.lit("*"))
    members = groupings.select("lang_key", "source_key", F.explode(wider).alias("grouping")).join(
        groupings.select("grouping").distinct(), "grouping", "left_semi"
    )
    points = stored(
        judged.filter("NOT base_failed").join(members, ["lang_key", "source_key"]).select("grouping", *(f"x{i}" for i in SIDES))
    )
    judged = judged.join(groupings, ["lang_key", "source_key"], "left")
    far = _distance(judged.join(robust_estimates(points), "grouping", "left"))
    distance = F.when(~F.col("base_failed"), F.col("d2") / F.col("unit"))
    return far.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (distance <= FARTHEST)).alias("kept"), distance.alias("distance"),
    ).withColumn("kept", F.coalesce("kept", F.lit(False)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdicts for all documents of a folder."""
    return judge_quality(read_table(spark, sf_dir, "documents"))
