"""Where jobs keep what they write: raw files, staging, warehouse, quarantine and run logs.

A workspace is a folder on shared storage. By default it lives under the folder the session
names in ``spark.checkpoint.dir`` (the cluster's shared checkpoint location), one workspace
per landing zone, so two landing zones never overwrite each other's tables.

Layout under the workspace root::

    raw/<country>/<file_name>            comma-separated raw extracts
    staging/<dataset>                    typed staging tables (Parquet)
    quarantine/population_lines          over-long population lines
    warehouse/<table>                    ten warehouse tables, partitioned by LOAD_ID and COUNTRY
    warehouse/_load_status/<load>        per (country, table): rows built, loaded or not
    warehouse/_current_loads.json        the load that readers see for each country
    logs/<name>                          job logs (null counts, row funnel, shapes)
    runs/<run_id>/...                    scratch of one run, removed by that run
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from statmart.session import configure

# Name of the workspace setting; when unset, the workspace goes under spark.checkpoint.dir.
WORKSPACE_CONF = "statmart.workspace"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the current run created itself."""
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers and fingerprints), replacing it."""
    fs, p = _jvm_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file in one step: readers see the old text or the new one."""
    draft = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    jvm = spark.sparkContext._jvm
    fs, source = _jvm_path(spark, draft)
    hadoop = jvm.org.apache.hadoop.fs
    how = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE
    target = fs.makeQualified(hadoop.Path(path))
    hadoop.FileContext.getFileContext(target.toUri(), fs.getConf()).rename(fs.makeQualified(source), target, how)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification times)."""
    h = hashlib.sha256()
    for path in paths:
        fs, p = _jvm_path(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:absent".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()


def shared_root(spark: SparkSession) -> str:
    """The folder jobs write to: ``statmart.workspace``, else ``spark.checkpoint.dir``.

    All executors must reach it. Only a local session, whose executors are its own process, may
    go without either setting: it gets a temporary folder, kept in ``statmart.workspace``.
    """
    root = spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    root = root or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "No shared folder to write to: set spark.checkpoint.dir (or statmart.workspace) "
                "to a location every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="statmart-")
        spark.conf.set(WORKSPACE_CONF, root)
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """Paths of one landing zone's raw files, staging, warehouse and logs."""

    root: str

    def raw(self, country: str | None = None) -> str:
        return f"{self.root}/raw" + (f"/{country}" if country else "")

    def staging(self, dataset: str) -> str:
        return f"{self.root}/staging/{dataset}"

    def quarantine(self, name: str = "population_lines") -> str:
        return f"{self.root}/quarantine/{name}"

    def warehouse(self, table: str) -> str:
        return f"{self.root}/warehouse/{table}"

    def load_status(self, load: str) -> str:
        return f"{self.root}/warehouse/_load_status/{load}"

    def current_loads(self) -> str:
        return f"{self.root}/warehouse/_current_loads.json"

    def log(self, name: str) -> str:
        return f"{self.root}/logs/{name}"

    def table(self, name: str) -> str:
        """Any other named table kept by the workspace (revisions, partitioned copies)."""
        return f"{self.root}/tables/{name}"

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/streams/{name}/_checkpoint"

    def stream_output(self, name: str) -> str:
        return f"{self.root}/streams/{name}/output"

    def new_run(self) -> str:
        """A fresh scratch folder for one run; the run removes it when done."""
        return f"{self.root}/runs/{uuid.uuid4().hex}"

    def marker(self, name: str) -> str:
        return f"{self.root}/_markers/{name}"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.parquet(path)


def workspace_for(spark: SparkSession, landing_dir: str) -> Workspace:
    """The workspace of one landing zone under the session's shared folder."""
    configure(spark)
    key = hashlib.sha1(landing_dir.rstrip("/").encode()).hexdigest()[:16]
    return Workspace(f"{shared_root(spark)}/statmart/{key}")
