"""Run pipeline stages with checkpoints in a user-supplied directory, so an interrupted job can resume."""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from closebook.files import HadoopFileSystem

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_PROGRESS_FILE = "_stages.json"


class StageResult(NamedTuple):
    """A completed stage's name, Parquet output subdirectory and output document count."""

    name: str
    subfolder: str
    documents: int


def run_stages(
    docs: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> list[StageResult]:
    """Run ``docs`` through the stages not yet completed in ``output_dir``, and return the results of all stages.

    Each stage attempt writes to a new subdirectory, which is committed only once ``_stages.json`` lists
    it. No output is overwritten or deleted, and output from a failed attempt is never read.

    The corpus must not change between attempts. Raises ``ValueError`` if ``output_dir`` holds a run with a
    different corpus path or different stages; appending new stages is allowed.
    """
    spark = docs.sparkSession
    fs = HadoopFileSystem(spark)
    progress_path = f"{output_dir}/{_PROGRESS_FILE}"
    progress = fs.read_json(progress_path) or {
        "corpus": fs.uri(corpus_dir),
        "stages": [],
    }
    results = [StageResult(**result) for result in progress["stages"]]
    names = [name for name, _ in stages]
    if (
        progress["corpus"] != fs.uri(corpus_dir)
        or [result.name for result in results] != names[: len(results)]
    ):
        raise ValueError(
            f"{output_dir} holds a run of another corpus or of other stages"
        )

    if results:
        docs = spark.read.parquet(f"{output_dir}/{results[-1].subfolder}")
    for name, stage in stages[len(results) :]:
        subfolder = f"{len(results) + 1}-{name}-{uuid.uuid4().hex[:8]}"
        stage(spark, docs, corpus_dir).write.parquet(f"{output_dir}/{subfolder}")
        docs = spark.read.parquet(f"{output_dir}/{subfolder}")
        results.append(StageResult(name, subfolder, docs.count()))
        fs.write_json(
            progress_path,
            progress | {"stages": [result._asdict() for result in results]},
        )
    return results


def read_stage(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the output documents of a stage completed by ``run_stages``."""
    progress = HadoopFileSystem(spark).read_json(f"{output_dir}/{_PROGRESS_FILE}") or {
        "stages": []
    }
    subfolders = {result["name"]: result["subfolder"] for result in progress["stages"]}
    if name not in subfolders:
        raise FileNotFoundError(f"No stage {name!r} has finished in {output_dir}")
    return spark.read.parquet(f"{output_dir}/{subfolders[name]}")
