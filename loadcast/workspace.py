"""Where jobs put their stage tables, models and stream checkpoints.

Scratch data and stream checkpoints go under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can read them and a lost
executor never takes a stage with it.

Stage tables and models outlast the session in a :class:`StageStore`. It lies in the folder that the
setting ``spark.loadcast.store`` names, or else under ``spark.checkpoint.dir``. Each build
writes a folder of its own, and one new line in the store's record makes it the current one, for
the feed files it was built from. Readers of an older build aren't disturbed, and nothing is
deleted: :meth:`StageStore.superseded` lists folders that may go.

When no checkpoint folder is configured and Spark runs in local mode (tests,
a laptop), a fresh temporary folder is created and registered; on a cluster
a missing setting is an error, since a machine-local folder would not be
visible to the executors.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.schema import FEED_TABLES

#: Part of what a stored stage is found by; raise it when stages are built in another way.
STAGES_VERSION = 2
_RECORD = "stage string, feeds string, folder string, about string, published_at timestamp_ntz"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadcast-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (HDFS, object store) before running loadcast jobs"
        )
    return sc.getCheckpointDir().rstrip("/")


def store_root(spark: SparkSession) -> str:
    """The folder whose stage tables and models later sessions find again."""
    named = spark.conf.get("spark.loadcast.store", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(named or checkpoint_root(spark)).rstrip('/')}/loadcast-stages"


@dataclass
class StageStore:
    """Stage tables and models of one data folder, with a record of what each was built from."""

    spark: SparkSession
    root: str

    def record(self) -> DataFrame:
        """One row per published build: stage, feeds, folder, about and published_at."""
        try:
            return self.spark.read.schema(_RECORD).option("recursiveFileLookup", True).parquet(f"{self.root}/record")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _RECORD)

    def build(self, stage: str, feeds: str, write: Callable[[str], Any]) -> tuple[str, Any]:
        """Let ``write`` fill a new folder, then make it the current build of ``stage``.

        What ``write`` returns (numbers and texts) is kept in the record.
        """
        build = f"{stage}-{uuid.uuid4().hex}"
        folder = f"{self.root}/builds/{build}"
        about = write(folder)
        row = (stage, feeds, folder, json.dumps(about), datetime.now(timezone.utc).replace(tzinfo=None))
        self.spark.createDataFrame([row], _RECORD).coalesce(1).write.parquet(f"{self.root}/record/{build}")
        return folder, about

    def current(self, stage: str, feeds: str) -> tuple[str, Any] | None:
        """Folder and description of the latest build of ``stage``, if it was built from ``feeds``."""
        last = self.record().where(F.col("stage") == stage).orderBy(F.desc("published_at"), "folder").first()
        return (last["folder"], json.loads(last["about"])) if last and last["feeds"] == feeds else None

    def superseded(self) -> DataFrame:
        """Folders of builds that a later build of the same stage has replaced."""
        last = F.max_by("folder", "published_at").alias("current")
        record = self.record()
        return record.join(record.groupBy("stage").agg(last), "stage").where("folder <> current").select("stage", "folder", "published_at")


@dataclass
class Workspace:
    """What this session has of one data folder: fresh folders, opened stages and the store of stages."""

    spark: SparkSession
    data_dir: str
    feeds: str
    root: str = ""
    stages: dict = field(default_factory=dict)
    lock: threading.RLock = field(default_factory=threading.RLock, repr=False)

    def __post_init__(self) -> None:
        tag = hashlib.sha1(self.data_dir.encode()).hexdigest()[:10]
        self.store = StageStore(self.spark, f"{store_root(self.spark)}/{tag}")
        if not self.root:
            run = uuid.uuid4().hex[:12]
            self.root = f"{checkpoint_root(self.spark)}/loadcast/{tag}/{run}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return self.path("tables", name)

    def checkpoint(self, name: str) -> str:
        return self.path("streams", name)

    def fresh(self, name: str) -> str:
        """A path nothing has been written to yet."""
        return self.path("scratch", f"{name}-{uuid.uuid4().hex[:8]}")


_WORKSPACES: dict[tuple[str, str, str], Workspace] = {}
_WORKSPACES_LOCK = threading.Lock()


def feed_state(spark: SparkSession, data_dir: str) -> str:
    """A text that changes when a feed file is added, replaced or removed.

    Lists the files' names, sizes and times on the executors; no content is read.
    """
    paths = [f"{data_dir}/{name}.parquet" for name in FEED_TABLES.values()]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    mark = F.xxhash64("path", "modificationTime", "length")
    count, marks = files.agg(F.count(F.lit(1)), F.bit_xor(mark)).first()
    return f"{STAGES_VERSION}:{count}:{marks}"


def workspace_for(spark: SparkSession, data_dir: str) -> Workspace:
    """The workspace of this session for one data folder, made on first use.

    Opened stages are kept, so a report that needs the clean table does not look for it twice. When
    the feed files have changed, a new workspace takes over and every stage is
    built again.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), store_root(spark))
    with _WORKSPACES_LOCK:
        feeds, ws = feed_state(spark, key[1]), _WORKSPACES.get(key)
        if ws is None or ws.feeds != feeds:
            _WORKSPACES[key] = ws = Workspace(spark, key[1], feeds)
    return ws
