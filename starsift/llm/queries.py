"""Queries that run each operator with default parameters on the full tables of a corpus directory.

The ``_SQL`` constants are brute-force DuckDB reference queries that compute the same results without hashing.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.chat import parse_turns, trainable_text
from starsift.llm.decontamination import find_contamination
from starsift.llm.documents import PLAIN_WORD, SPACED_WORD
from starsift.llm.licenses import scan_licenses
from starsift.llm.line_dedup import delete_repeated_lines
from starsift.llm.lm_scores import stupid_backoff_scores
from starsift.llm.mixing import MixPlan, mix_sources
from starsift.llm.near_duplicates import jaccard_components
from starsift.llm.neighbours import nearest_neighbours
from starsift.llm.quality import QualityModel, fit_quality_model
from starsift.llm.tables import CorpusTables

QUALITY_THRESHOLD = 0.3


def _word_rows_sql(table: str, key: str, word_pattern: str, n: int) -> str:
    """Build SQL that tokenizes each text into one row per word.

    Each row has the word's 1-based ``place``, the text's ``n_words``, and up to ``n`` words from there in ``ahead``.
    """
    lowercased = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"""
    SELECT {key}, n_words, place,
           list(word) OVER (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING) ahead
    FROM (SELECT {key}, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT {key}, regexp_extract_all({lowercased}, '{word_pattern}') AS words FROM {table}))"""


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses each document mentions (``base_labels``) and those it mentions or quotes (``labels``).

    ``score`` is the highest containment of any matching template, or 0 if none matches.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(CorpusTables(spark, sf_dir).documents).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.first_word").alias("first_word"),
        F.array_max("mentions.first_word").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by a Jaccard similarity of 0.8 on five-word shingles."""
    return jaccard_components(CorpusTables(spark, sf_dir).documents)


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE words AS ({_word_rows_sql("documents", "doc_id", SPACED_WORD, 5)}
), shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT DISTINCT doc_id, array_to_string(ahead, ' ') AS shingle
          FROM words WHERE len(ahead) = least(n_words, 5))
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS root FROM documents
    UNION SELECT partner, root FROM reached JOIN links USING (doc_id) WHERE root < partner
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = own.doc_id) AS n_shingles, component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = own.doc_id) AS n_links
FROM (SELECT doc_id, min(root) AS component_id FROM reached GROUP BY doc_id) own"""


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark 10-grams, with a digest of the matched item ids."""
    tables = CorpusTables(spark, sf_dir)
    return find_contamination(
        tables.documents.select("doc_id", "text"), tables.benchmark
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


CONTAMINATION_REPORT_SQL = f"""
WITH items AS MATERIALIZED (
    SELECT row_number() OVER () AS item, coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark
), item_words AS ({_word_rows_sql("items", "item", PLAIN_WORD, 10)}
), words AS MATERIALIZED ({_word_rows_sql("documents", "doc_id", PLAIN_WORD, 10)}
), passages AS MATERIALIZED (
    SELECT item_id, len(ahead) AS n, array_to_string(ahead, ' ') AS passage
    FROM item_words JOIN items USING (item) WHERE len(ahead) = least(n_words, 10)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + n)) AS hit
    FROM (SELECT doc_id, place, array_to_string(ahead[1:n], ' ') AS passage
          FROM words, (SELECT DISTINCT n FROM passages))
    JOIN passages USING (passage)
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, (SELECT count(*) FROM words WHERE words.doc_id = found.doc_id) AS n_words, n_hit, n_items, items_sha256,
       n_hit > 0 AS contaminated
FROM found"""


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Build a mix with source weights 3, 1, 2, 3, ... in name order, a 1.5x corpus budget and at most two epochs."""
    weights = F.array(*map(F.lit, (3, 1, 2)))
    return mix_sources(
        docs,
        lambda _, rank: F.get(weights, (rank % 3).cast("int")),
        total_share=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words that :func:`build_default_mix` takes from each document."""
    mix = build_default_mix(CorpusTables(spark, sf_dir).documents)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def chat_digests(examples: DataFrame) -> DataFrame:
    """Parse chat examples back into one row per conversation, to check that no turn or trainable text was lost.

    Turns are parsed from the last example, which contains them all, and masked texts are concatenated in turn order.
    """
    turns = F.when(F.col("is_last"), parse_turns(F.col("text")))
    turn_strings = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = examples.withColumn("turns", F.explode(F.array(turns))).select(
        "conv_id",
        F.array_size("turns").cast("bigint").alias("n_parsed"),
        F.sha2(F.array_join(turn_strings, ""), 256).alias("turns_sha256"),
        F.struct("n_turns", trainable_text().alias("text")).alias("masked"),
        F.length("text").alias("n_chars"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max("n_parsed").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("masked"))["text"], "").alias(
            "masked"
        ),
        F.sum("n_chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.select(
        *("conv_id", "n_turns", "turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        *("formatted_chars", "n_examples"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 20% holdout set, whose labels are never used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).eqNullSafe(True)


def fit_default_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model using the positive labels outside the holdout set. Negative labels are not used."""
    return fit_quality_model(
        docs, labels.filter((F.col("quality") == 1) & ~is_held_out())
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold for keeping the document."""
    tables = CorpusTables(spark, sf_dir)
    model = fit_default_quality_model(tables.documents, tables.labels)
    scored = tables.documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document any runs of three lines or fifty words that occur earlier in the corpus."""
    deduplicated = delete_repeated_lines(
        CorpusTables(spark, sf_dir).documents.select("doc_id", "text")
    )
    n_lines = F.aggregate(
        "deleted_runs",
        F.lit(0).cast("bigint"),
        lambda acc, run: acc + run["end"] - run["start"],
    )
    return deduplicated.withColumn("n_deleted_lines", n_lines)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = CorpusTables(spark, sf_dir).embeddings
    return nearest_neighbours(embeddings, embeddings.filter(F.col("vec_id") % 50 == 0))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    return stupid_backoff_scores(CorpusTables(spark, sf_dir).documents)


LANGUAGE_MODEL_SCORES_SQL = f"""
WITH words AS MATERIALIZED ({_word_rows_sql("documents", "doc_id", PLAIN_WORD, 3)}
), ngrams AS (
    SELECT doc_id, n_words, place, n, array_to_string(ahead[1:n], ' ') AS ngram
    FROM words, range(1, 4) orders(n) WHERE n <= len(ahead)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY ngram) - count(*) OVER (PARTITION BY ngram, doc_id) AS elsewhere,
           greatest((SELECT count(*) FROM words) - n_words, 1) AS n_other_words
    FROM ngrams
), shares AS (
    SELECT *, elsewhere / coalesce(lag(elsewhere) OVER (PARTITION BY doc_id, place ORDER BY n), n_other_words) AS share
    FROM counted
), scored AS (
    SELECT doc_id, coalesce(max(n) FILTER (elsewhere > 0), 0) AS n_matched,
           coalesce(arg_max(share, n) FILTER (elsewhere > 0), 0.4::DOUBLE / max(n_other_words))
               * pow(0.4, max(n) - greatest(n_matched, 1)) AS score
    FROM shares GROUP BY doc_id, place + n
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (n_matched = 0) AS n_unseen,
       count(*) FILTER (n_matched = 3) AS n_full_order, coalesce(sum(log10(score)), 0) AS log10_score,
       pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""
