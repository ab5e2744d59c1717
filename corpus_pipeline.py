"""A text corpus made ready for training, stage by stage.

Bad texts go, one document of each group of near duplicates stays, documents
that hold benchmark passages go, personal data is masked and the texts are
encoded. Each stage takes the documents that the one before it kept, written as
Parquet, and returns them with the columns of ``documents``; the last adds token ids.

Defined results for odd rows: an empty or null text is judged like any other and, if it
stays, has no tokens. Rows without a ``doc_id`` are judged by their text alone and are
nobody's duplicate. Of rows equal in id and text one stays. Further columns are kept
whatever their names, but for ``token_ids`` and ``n_tokens``, which the last stage writes.
An empty table gives an empty one.

    from corpus_pipeline import run
    tokens = run(spark, "hdfs:///tables")
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm import byte_pairs, personal_data, phrase_index, quality_rules, shingle_join
from haulage.llm.storage import run_folder, stored, table


TEXTS = ["doc_id", "text"]


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, text and one column for all others, so that no operator's column can clash with them."""
    return docs.select(*TEXTS, F.struct(F.lit(True), *(c for c in docs.columns if c not in TEXTS)).alias("others_"))


def unpacked(found: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The packed ``columns``, some of them ``changed``."""
    return found.select(*((changed.get(c) if c in changed else F.col(c) if c in TEXTS else F.col("others_").getField(c)).alias(c)
                          for c in columns))


def drop_bad_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text scores at least 0.5, by rules fitted on the labelled ones."""
    model = quality_rules.fit_on_documents(docs, quality_rules.training_labels(table(spark, sf_dir, "labels")))
    return unpacked(quality_rules.with_score(packed(docs), model).where("score >= 0.5"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 on five-word shingles, keep the one with the smallest id."""
    groups = shingle_join.near_duplicates(docs, run_folder(spark, "near-duplicates"), n=5, least=(80, 100))
    kept = docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("doc_id")
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(TEXTS)).select(docs.columns))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least one word in twenty."""
    found = phrase_index.with_matches(packed(docs), table(spark, sf_dir, "benchmark"), run_folder(spark, "phrases"))
    return unpacked(found.where(~phrase_index.contaminated()), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace mail addresses, IP addresses, card and phone numbers by the names of their kinds."""
    found = personal_data.with_spans(packed(docs), personal_data.fit_tagger(docs))
    masked = F.col("personal.masked")
    return unpacked(found, docs.columns, text=masked, n_chars=F.length(masked).cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the texts' byte-pair ids and their number."""
    encoded = byte_pairs.with_token_ids(docs, byte_pairs.rank_file(spark))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", drop_bad_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("personal_data", mask_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; what each one keeps is written to the shared folder."""
    folder = run_folder(spark, "pipeline")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
