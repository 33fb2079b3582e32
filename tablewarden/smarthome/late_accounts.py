"""Route streaming device requests, handling late-arriving accounts."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else
from tablewarden.functions.statements import is_op
from tablewarden.operators import screening
from tablewarden.operators.fragments import FRAGMENT
from tablewarden.operators.relational import union_all
from tablewarden.plans.ordered import MIN_LONG_SQL
from tablewarden.smarthome.inputs import SCHEMAS
from tablewarden.smarthome.model import ACCOUNT_FRAGMENTS, EMAIL_SUFFIXES
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.datasets import schema_to_ddl, write_partitioned
from tablewarden.sources.store import Append, TableWrite
from tablewarden.streaming.awaiting import EXPIRED, LATE, OUTCOME, PARENT, BufferedJoin
from tablewarden.streaming.merged import Batch, Feed, MergedStream
from tablewarden.streaming.runner import BatchEffect

WAIT_HOURS = 72.0

# Account opening events. A null timestamp marks a pre-existing account.
ACCOUNT_OPENINGS_FEED = Feed("account_id bigint, email string, opened_at timestamp")

_REQUESTS_FEED = Feed(SCHEMAS["device_request"], row_id="seq")


class RequestRouter:
    """Buffer each request until the account with its email opens, then route it to its fragment.

    Openings must arrive in event-time order, while requests may be out of order or duplicated. A
    request is ``routed`` if its account was open when it was sent, and ``routed_late`` if it opened
    within ``wait_hours``. It goes to ``rejects/<job>`` as ``unrouted`` if its email matches no
    fragment, as ``untimed`` if it has no timestamp, and as ``expired`` once the event time of the
    openings passes its deadline. Pending requests are buffered in ``waiting/<job>``.
    """

    def __init__(self, run: Run, wait_hours: float = WAIT_HOURS):
        self._store, self._job = run.store, run.job
        timeout = timedelta(hours=wait_hours)
        self._join = BufferedJoin(run.job, "email", "opened_at", "sent_at", timeout)
        self._tables = {name: f"{run.job}/{name}" for name in EMAIL_SUFFIXES}
        self._tables["rejects"] = f"rejects/{run.job}"

    @property
    def started(self) -> bool:
        """Whether the store has this router's tables."""
        return self._join.waiting_table in self._store

    def open_all_along(self, accounts: DataFrame) -> None:
        """Register pre-existing accounts, which count as open before any request."""
        openings = accounts.selectExpr(
            "account_id", "email", "timestamp(NULL) AS opened_at"
        )
        self._stream().idle(lambda batch: self._route({**batch, "openings": openings}))

    def backfill(self, openings: DataFrame, requests: DataFrame) -> None:
        """Replay stored ``ACCOUNT_OPENINGS_FEED`` rows and requests in batches by event time."""
        sources = {
            "openings": (openings, "opened_at"),
            "device_request": (requests, "sent_at"),
        }
        feeds = {
            name: df.selectExpr(
                "*", f"coalesce(unix_micros({time_col}), {MIN_LONG_SQL}) AS _time"
            )
            for name, (df, time_col) in sources.items()
        }
        self._stream().backfill(feeds, "_time", self._route)

    def follow(
        self,
        inbox: str,
        feed_name: str = "openings",
        openings: Feed = ACCOUNT_OPENINGS_FEED,
    ) -> None:
        """Consume available files in the inbox's ``device_request`` and openings subdirectories."""
        stream = self._stream(feed_name, openings)
        stream.follow(
            inbox, lambda batch: self._route({**batch, "openings": batch[feed_name]})
        )
        if not self.started:
            self._stream().idle(self._route)

    def end(self) -> None:
        """Expire all pending requests, since no more accounts will open."""
        if not self.started or not self._store.read(self._join.waiting_table).isEmpty():
            self._stream().idle(partial(self._route, ended=True))

    def outcomes(self) -> DataFrame:
        """Return the resolved requests, with the account and fragment of the routed ones."""
        parts = {name: self._store.read(table) for name, table in self._tables.items()}
        fragment = F.when(screening.is_accepted(), F.col(FRAGMENT)).alias(FRAGMENT)
        resolved = ACCOUNT_FRAGMENTS.union(parts)
        return resolved.select("seq", "email", screening.STATUS, "account_id", fragment)

    def _stream(
        self, feed_name: str = "openings", openings: Feed = ACCOUNT_OPENINGS_FEED
    ) -> MergedStream:
        return MergedStream(
            self._store,
            self._job,
            {feed_name: openings, "device_request": _REQUESTS_FEED},
        )

    def _route(self, batch: Batch, ended: bool = False) -> BatchEffect:
        requests = ACCOUNT_FRAGMENTS.route(batch["device_request"])
        requests = screening.reject_where(requests, F.isnull("sent_at"), "untimed")
        result = self._join.step(
            self._store, batch["openings"], screening.accepted(requests), ended
        )

        classified = screening.reject_where(
            result.judged, F.col(OUTCOME) == EXPIRED, "expired"
        )
        classified = union_all([classified, screening.rejected(requests)])
        tables = self._write(classified, waiting_schema=schema_to_ddl(requests))
        return BatchEffect(tables | result.tables, result.counters)

    def _write(self, requests: DataFrame, waiting_schema: str) -> dict[str, TableWrite]:
        """Write each request once: to its fragment, the rejects table or the waiting table."""
        accepted = screening.is_accepted()
        is_pending = accepted & F.isnull(OUTCOME)
        routed_status = if_else(F.col(OUTCOME) == LATE, "routed_late", "routed")
        # The write sorts rows by target, and integers sort much faster than strings.
        target_ids = {name: i for i, name in enumerate([*self._tables, "waiting"])}
        target = F.when(is_pending, target_ids["waiting"]).when(
            ~accepted, target_ids["rejects"]
        )
        for name in EMAIL_SUFFIXES:
            target = target.when(F.col(FRAGMENT) == name, target_ids[name])
        df = requests.withColumns(
            {
                screening.STATUS: F.coalesce(
                    screening.STATUS, F.when(~is_pending, routed_status)
                ),
                "account_id": F.col(PARENT)["account_id"],
                "target": target,
            }
        ).drop(OUTCOME, PARENT)

        partition_values = [*map(str, target_ids.values())]
        written = write_partitioned(
            df, self._store.folder(self._job), "target", partition_values
        )
        partitions = dict(zip(target_ids, written.values()))
        output_schema = schema_to_ddl(df.drop("target", FRAGMENT))
        tables = {
            self._join.waiting_table: replace(
                partitions["waiting"], schema=waiting_schema
            )
        }
        for name, table in self._tables.items():
            tables[table] = Append(replace(partitions[name], schema=output_schema))
        return tables


def _inserted_accounts(changes: DataFrame) -> DataFrame:
    inserts = changes.filter(is_op("insert"))
    return inserts.selectExpr("account_id", "email", "sent_at AS opened_at").dropna()


@job
def stream_requests_await_inserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
    wait_hours: float = WAIT_HOURS,
    ended: bool = False,
) -> DataFrame:
    """Route incoming requests, buffering those with an unknown email until its account is inserted.

    Stored accounts count as always open. Any other account opens at the send time of the first
    insert for its email that has an id and a timestamp; inserts must arrive in that order. Each of
    the two feeds arrives in an inbox subdirectory of the same name. Set ``ended`` to expire the
    remaining requests, as a backfill does. Returns the resolved requests as ``routed``,
    ``routed_late``, ``unrouted``, ``untimed`` or ``expired``.
    """
    run = Run(spark, data_dir, out_dir, "stream_requests_await_inserts")
    router = RequestRouter(run, wait_hours)
    if not router.started:
        router.open_all_along(run.table("account"))
    if inbox is None:
        changes, requests = run.inputs("account_change", "device_request").values()
        router.backfill(_inserted_accounts(changes), requests)
    else:
        router.follow(
            inbox, "account_change", Feed(SCHEMAS["account_change"], _inserted_accounts)
        )
    if ended or inbox is None:
        router.end()
    return router.outcomes()
