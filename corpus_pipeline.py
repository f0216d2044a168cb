"""A training corpus from raw documents: filtered, deduplicated, decontaminated and packed.

Each stage takes the session, the documents kept so far and the folder of tables, and
returns the documents it keeps; the last returns where their tokens lie in the training
sequences.  ``run`` writes what each stage returns and reads it as the input of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.decontamination import find_benchmark_items
from spokeflow.llm.jaccard_join import first_of_each_group
from spokeflow.llm.packing import pack_documents
from spokeflow.llm.quality import fit_quality, score_quality
from spokeflow.llm.tokens import tokenizer_file
from spokeflow.llm.toxicity import fit_toxicity, score_toxicity
from spokeflow.session import output_path


#: Columns that the stages work on; all others only travel along.
USED = ("doc_id", "text", "lang")


def _packed_up(docs: DataFrame) -> DataFrame:
    """``docs`` with all unused columns in one, so that no stage can take or replace them by name."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*(c for c in docs.columns if c in USED), F.struct(F.lit(True).alias("is_document"), *others).alias("other_columns"))


def _as_before(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``kept`` with the columns of ``docs``."""
    return kept.select(*(F.col(c) if c in USED else F.col("other_columns")[c].alias(c) for c in docs.columns))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules learnt from the quality labels find good.

    A null text is judged like an empty one.  An empty table stays empty.
    """
    rows = _packed_up(docs)
    model = fit_quality(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _as_before(score_quality(rows, model).where("good"), docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language.

    A null text is judged like an empty one.  An empty table stays empty.
    """
    rows = _packed_up(docs)
    model = fit_toxicity(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _as_before(score_toxicity(rows, model).where("not toxic"), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its runs of five words.

    Documents without words are in no group, so all of them stay.
    """
    return _as_before(first_of_each_group(_packed_up(docs)), docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is text of the benchmark; so also those without words."""
    found = find_benchmark_items(_packed_up(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _as_before(found.where(~F.col("contaminated")), docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every token of the documents in sequences of 2048; a null text has only its end token."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = output_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
