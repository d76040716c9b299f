"""From raw documents to token ids: the preparation of a training corpus.

Documents without a recognisable language go, one document of each class of
near-duplicates stays, documents made of benchmark passages go, secrets are
masked, and what is left is encoded. Each stage takes and returns a table of
documents (the last returns token ids), and is written before the next one
starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import decontamination, language_id, near_duplicates, secrets, segmentation
from gridlens.llm.queries import read, tokenizer_file, vocabulary
from gridlens.session import materialize

LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that no known language explains best.

    Where no document has a known language, all with letters stay.
    """
    model = language_id.fit(docs, vocabulary(tokenizer_file()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Plain names inside, so that documents may have columns of any name.
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index("text")]))
    found = materialize(language_id.identify(rows, model, keep=tuple(names)))
    recognised = F.col("lang_pred") != language_id.UNDETERMINED
    recognised &= F.col("score") >= LEAST_LANGUAGE_SCORE
    # The score only compares the known languages; a text in none of them fits all badly.
    known = {c: F.col(names[docs.columns.index(c)]) for c in ("doc_id", "lang")}
    for lang, (usual, least) in language_id.least_fits(found.withColumns(known)).items():
        fits = language_id.steadied(F.col("log_chance"), F.col("letters"), usual) >= least
        recognised &= (F.col("lang_pred") != lang) | fits
    return found.filter(recognised).select(*names).toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs)
    stays = classes.filter("kept").select(F.col("doc_id").alias("id"), F.col("node").alias("same")).distinct()
    node = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), node.alias("node"))
    kept = rows.join(
        stays, rows["own_id"].eqNullSafe(stays["id"]) & rows["node"].eqNullSafe(stays["same"]), "left_semi"
    )
    return kept.dropDuplicates(["own_id", "node"]).select("row.*")


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    found = decontamination.find_contamination(docs, read(spark, sf_dir, "benchmark"))
    gone = found.filter("contaminated").select("key").distinct()
    rows = docs.select(F.struct("*").alias("row"), decontamination.row_key().alias("key"))
    return rows.join(gone, "key", "left_anti").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials; ``n_chars`` follows the new text."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document; decoding gives its text back."""
    return segmentation.encode_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", uncontaminated),
    ("secrets", without_secrets),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; one row per document that stays."""
    docs = source = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replaces=None if docs is source else docs)
    return docs
