"""Jobs over the stored tables of texts, pages and vectors.

Each takes the session and a tables folder, applies one operator to a whole table and returns its result
with the columns that reports and comparisons use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import (
    decontamination,
    html,
    licenses,
    packing,
    quality,
    simhash,
    spelling,
    substrings,
    token_rollup,
    toxicity,
    vector_duplicates,
    vectors,
    whitening,
)
from emporia.llm.text import read
from emporia.llm.tokens import tokenizer_path
from emporia.session import output_dir

TOKENIZER = "word_bpe_49k.json"


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, and how many characters it has."""
    found = html.extract_text(read(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, as 16 hexadecimal digits, and its group of near-duplicates."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document goes in training sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_path(TOKENIZER))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a new ledger of all documents."""
    ledger = output_dir(spark, "token-ledger")
    counts = token_rollup.count_tokens(read(spark, tables_dir, "documents"), tokenizer_path(TOKENIZER), TOKENIZER)
    token_rollup.commit_batch(spark, ledger, "documents", counts)
    return token_rollup.totals(spark, ledger)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document says about licences."""
    return licenses.scan_licenses(read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    rows = read(spark, tables_dir, "embeddings")
    found = vectors.nearest(rows, rows.where("vec_id % 100 = 0"))
    return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is good, and whether it should be kept."""
    return quality.quality_scores(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages of 20 words or more, and a digest of the rest."""
    return substrings.remove_repeats(read(spark, tables_dir, "documents")).drop("text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic; a fifth of the labels is held out to measure that."""
    held = lambda: F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read(spark, tables_dir, "labels").where(~held())
    found = toxicity.toxicity_scores(read(spark, tables_dir, "documents"), labels)
    return found.select("doc_id", held().alias("held_out"), "score", "predicted")


def word_variants(documents: DataFrame) -> DataFrame:
    """Every word of at least 5 letters that occurs 3 times or more, with the form it is a variant of."""
    return spelling.group_variants(spelling.count_words(documents))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates and the group that they form."""
    return vector_duplicates.near_duplicate_vectors(read(spark, tables_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every vector, one row each, with measures of their quality.

    Numbers are taken in steps of 1/64, as whole numbers, so that sums are exact in any order of rows.
    """
    usable = whitening.finite(read(spark, tables_dir, "embeddings"), "embedding")
    steps = usable.select("vec_id", F.transform("x", lambda c: F.floor(64 * c) + 1_000_000).alias("steps"))
    model = whitening.fit(steps, 32, "steps")
    white = model.apply(steps, "steps")
    error = model.identity_error(white)
    share = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    rows = white.select("vec_id", "deviation", F.posexplode("x").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(share, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
