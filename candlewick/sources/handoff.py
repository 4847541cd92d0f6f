"""CSV handoffs: dated folders that stage bars between the extract and load steps."""

from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.columns import conform_to_schema, empty_frame
from candlewick.prices.bars import LoadStats, load_rank
from candlewick.schemas import BAR, LOAD_RANK, RANKED_BAR, schema
from candlewick.sources.folder import Folder

_CSV_SCHEMA = schema(**{field.name.upper(): field.dataType for field in BAR})
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_COMPLETION_MARKER = "_complete.json"
# Spark readers ignore folders whose names start with an underscore.
_SUPERSEDED_DIR = "_superseded"


@dataclass(frozen=True)
class Handoff:
    """A run's ranked bars and load statistics. The last line of the last file takes precedence."""

    bars: DataFrame
    extent: LoadStats


def write_handoff(bars: DataFrame, folder: str, run_date: date) -> str:
    """Write a run's bars in order as CSV with an uppercase header, and return the output path.

    Empty input writes only the header. A rerun replaces the dated folder once its output is fully
    written, moving the previous output to ``_superseded``. A completion marker is written last and
    stores the load statistics, so the load step only has to parse the CSV once.
    """
    root = Folder(bars.sparkSession, folder)
    name = _dated_name(run_date)
    temp_dir = f"{_SUPERSEDED_DIR}/{name}-{uuid4().hex}"
    observation = Observation()
    observed_df = conform_to_schema(bars, BAR).observe(
        observation, *LoadStats.aggregates()
    )
    observed_df.toDF(*_CSV_SCHEMA.names).write.options(**_CSV_OPTIONS).csv(
        f"{folder}/{temp_dir}"
    )
    if root.holds(name):
        root.move(name, f"{_SUPERSEDED_DIR}/{name}-{uuid4().hex}")
    root.move(temp_dir, name)
    Folder(bars.sparkSession, f"{folder}/{name}").add_note(
        _COMPLETION_MARKER, observation.get
    )
    return f"{folder}/{name}"


def read_handoff(spark: SparkSession, folder: str, run_date: date) -> Handoff:
    """Read the latest complete :func:`write_handoff` output for a run date, or an empty handoff."""
    run_folder = Folder(spark, f"{folder}/{_dated_name(run_date)}")
    if not run_folder.holds(_COMPLETION_MARKER):
        return Handoff(empty_frame(spark, RANKED_BAR), LoadStats([], 0))
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    file_no = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast(
        "long"
    )
    rank = load_rank(F.lit(run_date), file_no, line_no=F.monotonically_increasing_id())
    bars = (
        reader.csv(run_folder.path, _CSV_SCHEMA)
        .withColumn(LOAD_RANK, rank)
        .toDF(*RANKED_BAR.names)
    )
    return Handoff(bars, LoadStats(**run_folder.read_note(_COMPLETION_MARKER)))


def list_superseded_handoffs(spark: SparkSession, folder: str) -> list[str]:
    """List the output paths of superseded or interrupted extracts, for a retention job to delete."""
    superseded_folder = Folder(spark, f"{folder}/{_SUPERSEDED_DIR}")
    return [f"{superseded_folder.path}/{name}" for name in superseded_folder.names()]


def _dated_name(run_date: date) -> str:
    return f"prices_{run_date:%Y%m%d}"
