"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import collocations, language, licenses, mixing, near_duplicates, nearest, personal_data, pieces, \
    quality_rules, ranking, repeats, secret_scan
from txrisk.sources.tables import read_table


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids of documents that readers marked as good."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of each document."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface counts of each document and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge(docs, trusted_documents(spark, data_dir))
    return judged.select(F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "score")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of each document, best first."""
    found = licenses.scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    best = F.sort_array("notices", asc=False)
    return found.select(
        F.col("row.doc_id").alias("doc_id"), F.size("notices").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"),
        F.get(best, F.lit(0))["dice"].alias("best_dice"), F.get(best, F.lit(0))["passage"].alias("best_passage"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of each document: counts by kind, a digest of the basic kinds and all spans."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in secret_scan.KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(joined(basic), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), *counts[3:])


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id; never for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of those whose language is known."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = language.fit(docs.filter(F.col("doc_id").isNotNull() & ~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score")


def rank_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = ranking.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), ranking.score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= ranking.CUT).cast("int"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.filter("vec_id % 50 = 0"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere, as a digest."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, named for its smallest id."""
    found = near_duplicates.classes(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "class_id", "n_links")


def piece_model() -> pieces.Pieces:
    """The pieces of the model in the folder named by ``TOKENIZER_DIR``."""
    return pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of each document, and whether they decode to its text."""
    model = piece_model()
    coded = pieces.encode(read_table(spark, data_dir, "documents"), model)
    return coded.select("doc_id", F.size("ids").alias("n_pieces"), "ids",
                        pieces.decode(F.col("ids"), model).eqNullSafe(F.col("text")).alias("round_trip"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of each document: counts by kind, a digest of what its form shows, and all spans."""
    found = personal_data.scan(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    names = F.array(*map(F.lit, personal_data.KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    plain = F.filter("spans", lambda s: s["kind"] < len(personal_data.PATTERNS))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, F.lit(i)))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.KINDS)]
    return found.select(F.col("row.doc_id").alias("doc_id"), *counts[:4], F.sha2(joined(plain), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), *counts[4:])


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
