"""Workflow commands applied continuously from a command stream.

Each micro-batch drops commands already applied (same seq), applies the rest
in seq order against the stored state with the bulk engine, and commits the
next order, permit, lockout and history tables plus the outcomes.  A command
never waits for one with a smaller seq.  If such a one comes late, the state before it is
taken up again and everything from it on is applied once more, so that the
result is that of a single batch however the stream was cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators.workflow import apply_commands
from plantpulse.plans.store import TableStore
from plantpulse.streaming.common import run_until_done

STATE = ("work_orders", "permits", "lockouts", "status_history")


#: What is kept of each command's outcome.
OUTCOMES = (
    "seq long, action string, accepted boolean, reason string, order_id long, permit_id long, lockout_id long, "
    "for_order long, for_order_status string, for_order_version int"
)
#: A commit: its batch, the highest seq applied so far, and the version of each table.
COMMITS = "batch long, last_seq long, " + ", ".join(f"{name} int" for name in (*STATE, "outcomes", "arrived"))


def committed_state(store: TableStore, commit: Row | None = None) -> dict[str, DataFrame]:
    """The state tables as of ``commit``, by default the last micro-batch."""
    row = commit or store.current("commits").orderBy(F.desc("batch")).first()
    return {name: store.spark.read.parquet(store.path(name, row[name])) for name in (*STATE, "outcomes")}


def workflow_batch(store: TableStore, batch: DataFrame, batch_id: int, assets: DataFrame, users: DataFrame) -> None:
    """Apply one micro-batch and commit the next state.

    Every table gets a new version; the list of commits, which names those
    versions, is written last.  Readers follow its newest entry, so a
    batch interrupted before it commits leaves the previous state in force and
    is simply applied again on restart.  Commits that a late command overtakes leave the
    list; their commands are applied again with this batch.
    """
    commits = store.current("commits").orderBy("batch").collect()
    applied = committed_state(store, commits[-1])["outcomes"].select("seq")
    cmds = batch.dropDuplicates(["seq"]).join(applied, "seq", "left_anti").checkpoint(eager=True)
    first = cmds.agg(F.min("seq")).first()[0]
    if first is None:
        return
    kept = [c for c in commits if c["last_seq"] is None or c["last_seq"] < first]
    for overtaken in commits[len(kept) :]:
        cmds = cmds.unionByName(store.spark.read.parquet(store.path("arrived", overtaken["arrived"])))
    s = committed_state(store, kept[-1])
    res = apply_commands(cmds, assets, users, *[s[name] for name in STATE], earlier=s["outcomes"])
    tables = {"work_orders": res.orders, "permits": res.permits, "lockouts": res.lockouts, "status_history": res.history,
              "outcomes": s["outcomes"].unionByName(res.outcomes.select(*s["outcomes"].columns)), "arrived": cmds}
    _commit(store, kept, batch_id, cmds.agg(F.max("seq")).first()[0], tables)


def _commit(store: TableStore, kept: list[Row], batch_id: int, last_seq: int | None, tables: dict[str, DataFrame]) -> None:
    """Writes ``tables`` and then the list of commits: those ``kept`` and this one."""
    for name, df in tables.items():
        store.write(name, df)
    row = (batch_id, last_seq, *[store.versions(name)[-1] for name in (*STATE, "outcomes", "arrived")])
    store.write("commits", store.spark.createDataFrame([*map(tuple, kept), row], COMMITS))


def seed_state(store: TableStore, tables: dict[str, DataFrame]) -> None:
    """Store the starting state and an empty outcome table once (a no-op when already committed)."""
    if store.exists("commits"):
        return
    empty = {"outcomes": store.spark.createDataFrame([], OUTCOMES), "arrived": store.spark.createDataFrame([], "seq long")}
    _commit(store, [], -1, None, {**{name: tables[name] for name in STATE}, **empty})


def stream_workflow(spark: SparkSession, stream: DataFrame, store: TableStore, assets: DataFrame,
                    users: DataFrame, checkpoint: str) -> DataFrame:
    """Run the command stream to completion; return the outcome of every applied command."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        workflow_batch(store, batch, batch_id, assets, users)

    run_until_done(stream, handle, checkpoint, "workflow")
    return committed_state(store)["outcomes"].select("seq", "action", "accepted", "reason")
