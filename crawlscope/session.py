"""Spark session helpers and the shared scratch folder.

Iterative jobs cut their lineage by writing to the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage;
only a local session without it gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_DIRS: dict[int, str] = {}
_NOTE = "name string, value string"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "crawlscope") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context). Only a
    local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="crawlscope-ckpt-")
    sc.setCheckpointDir(_LOCAL_DIRS[key])
    return sc.getCheckpointDir() or _LOCAL_DIRS[key]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the session's checkpoint folder.

    The saved copy cuts the lineage, so later stages that read it do not compute it again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/crawlscope-{name}-{uuid.uuid4().hex[:12]}"


def read_if_there(spark: SparkSession, path: str, schema=None, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is nothing; any other trouble is an error."""
    try:
        reader = spark.read.options(**options)
        reader = reader if schema is None else reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_new(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to ``path``, which must not exist yet."""
    try:
        df.write.mode("errorifexists").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        raise FileExistsError(f"{path} already exists; remove it or choose a new folder to run again") from None


class StepStore:
    """Named results of a long job under one folder, so that a stopped job can go on.

    Every attempt to write a result gets a new folder, and only a finished one is noted in
    the small table ``finished``, a file per name. What a stopped attempt leaves behind is never read, so
    nothing has to be repaired or deleted before the next run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _noted(self, name: str) -> str:
        return f"{self.folder}/finished/{quote(name, safe='')}"

    def notes(self) -> dict[str, str]:
        """All noted names with their values; a few dozen bytes for each finished step."""
        table = read_if_there(self.spark, f"{self.folder}/finished", _NOTE, recursiveFileLookup="true")
        return {} if table is None else {r.name: r.value for r in table.collect()}

    def noted(self, name: str) -> str | None:
        """The value of one name, or None; takes as long however many others there are."""
        table = read_if_there(self.spark, self._noted(name), _NOTE)
        row = None if table is None else table.first()
        return row and row.value

    def note(self, name: str, value: str) -> None:
        row = self.spark.range(1).select(F.lit(name).alias("name"), F.lit(value).alias("value"))
        row.coalesce(1).write.mode("append").parquet(self._noted(name))

    def require(self, name: str, value: str) -> None:
        """Note a setting, or refuse to go on with results that were made with another one."""
        known = self.noted(name)
        if known is None:
            self.note(name, value)
        elif known != value:
            raise ValueError(f"{self.folder} holds results for {name} {known}, not {value}; choose a new folder")

    def read(self, name: str) -> DataFrame | None:
        """A finished result, or None."""
        part = self.noted(name)
        return None if part is None else self.spark.read.parquet(f"{self.folder}/{part}")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result and read it back; one that is finished already stays as it is."""
        if (known := self.read(name)) is not None:
            return known
        part = f"{name}/attempt-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.folder}/{part}")
        self.note(name, part)
        return self.spark.read.parquet(f"{self.folder}/{part}")
