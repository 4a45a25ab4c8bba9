"""Pipeline that builds a training mix from raw documents. Part of :mod:`starsift.llm`.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables.
All stages process texts without truncation and return empty output for empty input. All but the last preserve the
input columns, including arbitrarily named extra columns, and pass through nulls in columns they don't read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.decontamination import drop_contaminated
from starsift.llm.line_dedup import delete_repeated_lines
from starsift.llm.mixing import join_mix_texts
from starsift.llm.near_duplicates import drop_near_duplicates
from starsift.llm.queries import (
    QUALITY_THRESHOLD,
    build_default_mix,
    fit_default_quality_model,
)
from starsift.llm.tables import CorpusTables
from starsift.sources.scratch import keeps_only_result, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop documents that score below the threshold.

    The score depends only on the text, so duplicate rows get the same result. Null text is scored as an empty string.
    The threshold is inclusive. If no document is labelled good, all documents are kept.
    """
    model = fit_default_quality_model(docs, CorpusTables(spark, sf_dir).labels)
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, recompute ``n_chars``, and drop documents left blank by the deduplication.

    The first occurrence is kept, ordered by ``doc_id`` (nulls last) and then by text hash. Null and empty texts are
    unchanged, and rows with the same id and text are not deduplicated against each other.
    """
    has_deletions = F.size("deleted_runs") > 0
    deduped = delete_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.when(has_deletions, F.length("text")).otherwise(
            F.col("rest.n_chars")
        ),
    }
    return deduped.filter(~has_deletions | F.col("text").rlike(r"\S")).select(
        *(
            updated_columns.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id.

    A null id counts as the largest; between texts of one id, their hash decides. Null and wordless texts are near
    nothing and stay. Of rows with equal id and text, one stays.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row's text is checked independently, so ids may be null or duplicated. Null and empty texts are always kept.
    """
    return drop_contaminated(docs, CorpusTables(spark, sf_dir).benchmark)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as text chunks, each tagged with its document, shard and block.

    Null is treated as a regular source. All rows count towards their source's size, even with null or duplicate ids.
    Null texts and texts without words produce no chunks, and extra columns are dropped.
    """
    return join_mix_texts(docs, build_default_mix(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet to avoid recomputing it after executor loss."""
    docs = CorpusTables(spark, sf_dir).documents
    for _, stage in STAGES:
        previous_docs = docs
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
        release(previous_docs)
    return docs
