"""Create accounts from signup requests while satisfying all model constraints."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators import screening
from tablewarden.operators.defaults import fill_absent
from tablewarden.operators.keys import assign_keys
from tablewarden.operators.relational import lookup, semi_join, union_all
from tablewarden.plans.skew import prefilter_by_keys
from tablewarden.plans.staging import stage
from tablewarden.smarthome.model import ACCOUNT, ACCOUNT_USER, BUSINESS_DAY
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.store import Append


def get_known_senders(run: Run, among: DataFrame | None = None) -> DataFrame:
    """Return ``seq`` and a ``sender`` struct for each write by an existing, logged-in user.

    If ``among`` is given, users are looked up only for the writes it contains.
    """
    senders = run.input("write_sender").dropna()
    if among is not None:
        senders = stage(senders.join(among, "seq", "left_semi"))
    return semi_join(senders, run.table("app_user"), "user_id", unique=True).selectExpr(
        "seq",
        "struct(seq, user_id AS creator_id, login_date AS last_login_date) AS sender",
    )


def _get_signup_requests(run: Run) -> DataFrame:
    """Return each valid, unregistered email and its first request by a known, logged-in user."""
    requests = run.input("device_request").select("seq", "email")
    requests = screening.accepted(
        screening.reject_invalid(requests, ACCOUNT.only("email"))
    )
    senders = get_known_senders(run)
    earliest = (
        lookup(requests, senders, "seq")
        .groupBy("email")
        .agg(F.min("sender").alias("sender"))
    )
    existing = prefilter_by_keys(run.table("account"), requests, ["email"])
    signups = earliest.join(existing, "email", "left_anti").select("email", "sender.*")
    return screening.reject_where(signups, F.isnull("seq"), "missing_sender")


@job
def account_onboarding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Create an account for each unregistered email, with its sender as creator and first member.

    An email with no request from an existing user with a login date is quarantined as
    ``missing_sender``. New keys start above every account ID referenced by a membership, so new
    accounts cannot match orphaned memberships. Accounts and memberships are written in one commit.
    """
    run = Run(
        spark, data_dir, out_dir, "account_onboarding", "device_request", "write_sender"
    )
    if run.pending:
        offset = run.last_key(ACCOUNT, run.table("account_user"))
        keyed, last_key = assign_keys(
            _get_signup_requests(run),
            "account_id",
            ["seq", "email"],
            offset,
            screening.is_accepted(),
        )
        new_accounts = screening.finalize_status(screening.accepted(keyed), "opened")
        new_accounts = fill_absent(new_accounts, ACCOUNT, today)
        members = ACCOUNT_USER.conform(
            new_accounts.withColumnRenamed("creator_id", "user_id")
        )
        members = run.store.write("account_user", members)
        first_members = members.read(spark).withColumnRenamed("user_id", "member_id")
        report = union_all(
            [new_accounts.join(first_members, "account_id"), screening.rejected(keyed)]
        )
        output_cols = [
            "seq",
            "account_id",
            "creator_id",
            "last_login_date",
            "create_date",
            "member_id",
        ]
        run.commit(
            {
                "account": Append(ACCOUNT.conform(new_accounts)),
                "account_user": Append(members),
            },
            {"account": last_key},
            screened=keyed.select("email", "status", "reason"),
            report=report.select("email", "status", *output_cols),
        )
    return run.report()
