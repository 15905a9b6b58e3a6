"""End-to-end corpus jobs. Each takes a SparkSession and the directory of the Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding). Vocabulary files are read from
TOKENIZER_DIR. See each operator's docstring for how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, sha2

from kentro.llm import top_k, warc
from kentro.llm.corpus import materialize_result
from kentro.llm.jaccard import jaccard_components
from kentro.llm.licenses import scan_licenses
from kentro.llm.minhash import minhash_components
from kentro.llm.packing import BinPackingRule, tokenize_into_pieces, pack_pieces
from kentro.llm.periodic import find_periodic_runs
from kentro.llm.quality import OrdinalModel, fit_quality, score_quality
from kentro.llm.repeats import remove_repeats
from kentro.llm.sentence_pieces import encode_pieces
from kentro.llm.spelling import count_words, group_variants, split_words
from kentro.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from kentro.llm.word_cache import get_vocabulary_path
from kentro.sources.scratch import ScratchFolder
from kentro.sources.tables import read_table

# Hold out 20% of the documents from training to evaluate the classifiers.
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 5 = 0"

# Ratings have three grades: 0 badly written, 1 well written but toxic, 2 well written and clean.
GRADE_SQL = "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN if(toxic = 1, 1, 2) END"
WELL_WRITTEN_GRADE = 1

SEQUENCE_TOKENS = 2048


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each page's record."""
    with ScratchFolder(spark) as scratch:
        path = scratch.new_path()
        warc.write_archives(
            read_table(spark, data_dir, "pages"), path, min_revisit_bytes=1000
        )
        records = warc.read_archives(spark, path).selectExpr(
            *("page_id", "record_type", "record_id", "refers_to", "stored_bytes"),
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
        )
        materialized = materialize_result(records, "records")
    return warc.resolve_revisits(
        materialized, "payload_bytes", "payload_digest"
    ).selectExpr(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        "response_page_id AS refers_to",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the 32k SentencePiece model, verifying the ids and round trip."""
    encoded = encode_pieces(
        _read_texts(spark, data_dir), get_vocabulary_path("piece_bpe_32k.model")
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "n_mismatched", "round_trip"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for each id divisible by 20."""
    vectors = top_k.quantise(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k.search(
        top_k.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every previously seen 100-byte substring and report removal stats per document."""
    deduplicated = remove_repeats(_read_texts(spark, data_dir), width=100)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions (`base_labels`), plus those it quotes (`labels`).

    `score` is the highest containment of any matching template, or 0 if none matches.
    """
    scanned = scan_licenses(_read_texts(spark, data_dir))
    top_matches = F.filter("matches", lambda match: ~match["outranked"])
    return scanned.withColumn("matches", top_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(mentions.label, matches.label)), ',') AS labels",
        "coalesce(array_max(matches.containment), 0D) AS score",
        "bigint(size(matches)) AS n_matches",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and its probability of being well written (`score`)."""
    scored = score_quality(
        _read_texts(spark, data_dir), quality_model(spark, data_dir), WELL_WRITTEN_GRADE
    )
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "tail_probability AS score",
        "int(tail_probability >= 0.5) AS predicted",
        "expected_grade",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a word 5-gram Jaccard similarity of at least 0.75."""
    return jaccard_components(_read_texts(spark, data_dir), threshold=0.75, n_words=5)


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by word 3-gram similarity >= 0.85; flag one per group as `kept`."""
    return minhash_components(_read_texts(spark, data_dir), threshold=0.85, n_words=3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic passages."""
    return score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "bigint(size(passages)) AS n_passages",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    pieces = build_checksummed_pieces(_read_texts(spark, data_dir))
    return pack_pieces(pieces.drop("ids"), BinPackingRule(tokens=SEQUENCE_TOKENS))


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, each with a CRC-32 of its `ids`."""
    pieces = tokenize_into_pieces(
        docs, get_vocabulary_path("byte_bpe_50k.json"), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `variant_report` on the words of all documents."""
    return variant_report(split_words(_read_texts(spark, data_dir)))


def variant_report(words: DataFrame) -> DataFrame:
    """Return the preferred form and root of each `word` with at least 5 letters and 3 occurrences."""
    return group_variants(count_words(words, min_length=5, min_count=3), min_ratio=2)


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `periodic_report` on all documents."""
    return periodic_report(_read_texts(spark, data_dir))


def periodic_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its run with the most repeats, and two digests.

    Ties go to the first run. The run's columns are null if the document has no runs.
    `exponent_milli` is its length over its period, in thousandths. `runs_sha256` hashes one
    `start,length,period` line per run, and `collapsed_sha256` hashes the text with repeats removed.
    """
    has_more_repeats_sql = "run.length * best.period > best.length * run.period"
    run_lines_sql = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    doc_runs = find_periodic_runs(
        docs.select("doc_id", "text"), min_repeats=4, min_length=6
    )
    best_run_sql = f"aggregate(runs, get(runs, 0), (best, run) -> if({has_more_repeats_sql}, run, best))"
    return doc_runs.withColumn("best", expr(best_run_sql)).selectExpr(
        *("doc_id", "bigint(size(runs)) AS n_runs", "best.*"),
        "1000 * best.length DIV best.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Fit the quality model on the labelled documents, excluding the holdout set."""
    ratings = _read_training_labels(spark, data_dir).selectExpr(
        "doc_id", f"{GRADE_SQL} AS grade"
    )
    return fit_quality(_read_texts(spark, data_dir), ratings)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    return fit_toxicity(
        _read_texts(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")
