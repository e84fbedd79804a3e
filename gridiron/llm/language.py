"""The language of web pages from their text, markup, address and host together.

1. Counts of byte triples in documents of known language, added up over tasks,
   give each page a likelihood for every language.
2. Where texts decide clearly, grouped counts show which languages go with each
   declared markup language and each address suffix. Other pages aren't counted.
3. The same counts by host give priors. A host with few pages leans on its
   parent domain, and that on all pages.
4. The logarithms are added up, and the best sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.tables import read_table, stored
from gridiron.llm.url_filter import split_url

TRIPLES = 1 << 16
#: Neighbouring triples depend on each other, so a text counts as no more than this many.
MOST_TRIPLES = 50.0
#: Pages that an estimate further up counts as.
LEAN = 4.0
#: A text decides clearly if its best language is so many times as likely as the second.
CLEAR = 100.0
TEXTS_AT_ONCE = 256


def _triples(text: str | None) -> np.ndarray:
    """Hashes of the byte triples of a text in lower case."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8).astype(np.uint32)
    joined = data[:-2] * np.uint32(65536) + data[1:-1] * np.uint32(256) + data[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(16)


def triple_counts(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """Counts of byte triples for each language, over all of docs (text, lang)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), TRIPLES), np.int64)
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                if lang in languages:
                    counts[languages.index(lang)] += np.bincount(_triples(text.as_py()), minlength=TRIPLES)
        at, triple = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"language": at, "triple": triple, "n": counts[at, triple]})

    sums = docs.select("text", "lang").mapInArrow(counted, "language long, triple long, n long").groupBy("language", "triple").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((len(languages), TRIPLES))
    out[sums["language"].to_numpy(), sums["triple"].to_numpy()] = sums["n"].to_numpy()
    return out


def page_texts(html: Column) -> Column:
    """The text of a page without scripts, styles, comments and tags. An unclosed script or comment runs to the end."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)", " ")
    return F.regexp_replace(text, r"<[^<>]*>|&#?\w++;", " ")


def _by_language(n: int, name: str = "text_language") -> Column:
    return F.array(*(F.count_if(F.col(name) == i).cast("double") for i in range(n)))


def identify_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """The language of each page and its chance.

    pages has page_id, url and html; documents has text and lang, which is null
    where it isn't known. Nulls count as empty: a page without text is judged by
    the other evidence, one without any by how common languages are. Repeated
    rows are judged alike. Without documents of known language the result is
    null for all pages.

    Returns page_id, host, declared (the markup's language or null), suffix,
    text_language (by the text alone, null where it doesn't decide clearly),
    language and chance.
    """
    languages = sorted(row[0] for row in documents.select("lang").dropna().distinct().collect())
    host, _ = split_url(F.col("url"))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?is)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]+)""", 1))
    pages = pages.select(
        "page_id", host.alias("host"), declared.alias("declared"), page_texts(F.col("html")).alias("text")
    )
    if not languages:
        nothing = F.lit(None).cast("string")
        return pages.select(
            "page_id", "host", F.nullif("declared", F.lit("")).alias("declared"), F.regexp_extract("host", r"[^.]*$", 0).alias("suffix"),
            nothing.alias("text_language"), nothing.alias("language"), F.lit(None).cast("double").alias("chance"),
        )
    counts = triple_counts(documents, languages)
    shares = np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)).T.astype(np.float32)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                triples = _triples(" ".join(text.as_py().split()))  # white space left by tags is no evidence
                score = shares[triples].sum(axis=0, dtype=float)
                score *= min(1.0, MOST_TRIPLES / max(1, len(triples)))
                scores.append(score - score.max())
            yield batch.drop_columns(["text"]).append_column("evidence", pa.array(scores, pa.list_(pa.float64())))

    kind = pages.schema["page_id"].dataType.simpleString()
    n = len(languages)
    ranked = F.sort_array("evidence", asc=False)
    clear = F.get(ranked, F.lit(0)) - F.get(ranked, F.lit(1)) >= float(np.log(CLEAR))
    judged = stored(
        pages.mapInArrow(likelihoods, f"page_id {kind}, host string, declared string, evidence array<double>")
        .withColumn("text_language", F.when(clear, F.array_position("evidence", F.array_max("evidence")).cast("int") - 1))
        .withColumn("suffix", F.regexp_extract("host", r"[^.]*$", 0))
        .withColumn("domain", F.regexp_extract("host", r"[^.]*\.?[^.]*$", 0))
    )

    everywhere = judged.agg(_by_language(n)).first()[0]
    share = F.array(*(F.lit((x + 1) / (sum(everywhere) + n)) for x in everywhere))

    def smoothed(seen: str, above: Column) -> Column:
        size = F.aggregate(seen, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(seen, above, lambda s, p: (s + LEAN * p) / (size + LEAN))

    def log_given_language(column: str) -> DataFrame:
        """log P(value | language) up to a constant for every value of a column; 0 for one that no clear page has."""
        values = judged.groupBy(column).agg(_by_language(n).alias("seen"))
        return values.select(
            column, F.zip_with(smoothed("seen", share), share, lambda given, p: F.log(given / p)).alias(f"{column}_evidence")
        )

    hosts = judged.groupBy("domain", "host").agg(_by_language(n).alias("seen"))
    domains = hosts.groupBy("domain").agg(F.array(*(F.sum(F.get("seen", F.lit(i))) for i in range(n))).alias("domain_seen"))
    priors = hosts.join(domains, "domain").select(
        "host", smoothed("seen", smoothed("domain_seen", share)).alias("prior")
    )

    def add(a: str | Column, b: str | Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x + y)

    scored = (
        judged.join(priors, "host").join(log_given_language("declared"), "declared").join(log_given_language("suffix"), "suffix")
        .withColumn("score", add(add("evidence", F.transform("prior", lambda p: F.log(p))), add("declared_evidence", "suffix_evidence")))
        .withColumn("best", F.array_max("score"))
    )
    names = F.array(*map(F.lit, languages))
    return scored.select(
        "page_id", "host", F.nullif("declared", F.lit("")).alias("declared"), "suffix",
        F.get(names, F.col("text_language")).alias("text_language"),
        F.element_at(names, F.array_position("score", F.col("best")).cast("int")).alias("language"),
        (1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))).alias("chance"),
    )


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The languages of all pages of a folder, learnt from its documents."""
    return identify_languages(read_table(spark, sf_dir, "pages"), read_table(spark, sf_dir, "documents"))
