"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's full output, and the data directory. All
stages except the last preserve the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from panelspark.llm.line_dedup import drop_repeated_lines
from panelspark.llm.mixing import mix_sources
from panelspark.llm.near_dedup import drop_near_duplicates
from panelspark.llm.quality_rules import drop_low_quality
from panelspark.llm.queries import SOURCE_WEIGHTS, packing_plan, read_table
from panelspark.sources.warehouse import Warehouse


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Null and empty texts fail as too short."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Texts that were already null or empty are kept.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, with up to three copies each. Blanks are dropped."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence position to each chunk of every row, including duplicate rows.

    A null text is packed as a single end token.
    """
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents.parquet``, materialising each stage as Parquet.

    Each stage is written to ``corpus/NAME`` in the warehouse at ``output_dir``, or by default in a
    new warehouse in the shared directory. A rerun with the same ``output_dir`` resumes after the
    last published stage. Extra columns pass through to the last stage, and empty input produces
    empty output.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = warehouse.table("corpus", name)
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs
