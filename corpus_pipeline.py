"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the table directory. All stages
except the last return rows of ``documents`` with every column unchanged, including any extra
columns. Null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from gatehold.llm import jobs
from gatehold.llm.corpus import read_corpus_table, scratch_tables
from gatehold.llm.exact_dedup import drop_exact_duplicates
from gatehold.llm.mixing import apply_mix, plan_mix
from gatehold.llm.near_dedup import drop_near_duplicates
from gatehold.llm.packing import pack_documents
from gatehold.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity lexicon on the labels in ``sf_dir`` and drop documents scoring 0.5 or more."""
    return drop_toxic(docs, fit_toxicity(docs, jobs.training_labels(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Fully identical rows are deduplicated too."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each document zero, one or two times."""
    return apply_mix(docs, plan_mix(docs, **jobs.MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into full sequences and add a checksum to each piece."""
    pieces = pack_documents(
        docs, jobs.get_tokenizer_path(), jobs.END_ID, jobs.SEQUENCE_LENGTH
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Intermediate results are materialized as Parquet in the shared directory, so losing an executor
    never recomputes an earlier stage. Packing persists its own token table, which backs the result.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, pack_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark, "pipeline") as materialize:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return pack_stage(spark, docs, sf_dir)
