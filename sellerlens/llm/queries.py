"""The operators of this package applied to the landed tables of a data folder.

Each function takes (spark, data_dir), works on its whole table and returns its full
result; a few columns are digests of the operator's output, so that results can be
compared without carrying texts or token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm import (mixing, near_vectors, packing, page_text, personal_data, simhash, spelling, token_files, toxicity, url_rules,
                            whitening)
from sellerlens.llm.staging import new_folder
from sellerlens.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as coded token files, read them back and return per document
    its position, number of ids and their CRC-32."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(_read(spark, data_dir, "documents"), path, default_tokenizer())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into windows of 1024 tokens; one row per piece with its CRC-32."""
    packed = packing.pack_documents(_read(spark, data_dir, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under links of at most 2 differing SimHash bits."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's target."""
    documents, pieces = mixing.mixed_pieces(_read(spark, data_dir, "documents"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by fixed kind, a digest of those spans, all spans."""
    found = personal_data.personal_data(_read(spark, data_dir, "documents").select("doc_id", "text"))
    fixed = list(personal_data.PATTERNS)
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in fixed],
                        F.sha2(personal_data.span_text(fixed), 256).alias("base_sha256"),
                        personal_data.span_text(personal_data.KINDS).alias("spans"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    found = page_text.main_text(_read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL, with the rule or pattern behind it."""
    judged = url_rules.judge_urls(_read(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding at cosine 0.98 within its label."""
    return near_vectors.near_vectors(_read(spark, data_dir, "embeddings"), threshold=0.98)


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """Every embedding on the first whitened components, one row per vector and component,
    with the component's share of the variance and the worst error of the whole whitening."""
    vectors = _read(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(vectors, components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = whitening.identity_error(vectors, model)
    rows = model.apply(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(x)) for x in model.explained])
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document. A quarter of the ids is held out:
    their labels are never learnt from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _read(spark, data_dir, "labels").filter(~held_out))
    scored = model.apply(docs.select("doc_id", "text"), "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with their neighbours, commoner form and root."""
    return spelling.spelling_variants(_read(spark, data_dir, "documents"))
