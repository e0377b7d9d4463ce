"""Applying received requests to the hospital tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import ledger, verdicts
from wardflow.session import ensure_checkpoint_dir_for
from wardflow.sources.requests import parsed_requests
from wardflow.sources.tables import Tables
from wardflow.sources.versions import current_tables, publish


def _prescriptions(reqs: DataFrame, t: Tables) -> dict[str, DataFrame]:
    posted = verdicts.post_prescriptions(t.spark, reqs, t.stays, t.catalog("staff"), t.treatments, t.stock_lots, t.voucher_lines)
    return ledger.prescriptions_posted(posted.checkpoint(eager=True), reqs, t.stays, t.voucher_lines, t.stock_lots)


def _returns(reqs: DataFrame, t: Tables) -> dict[str, DataFrame]:
    """Returns of dispensed issues, and reductions of the others; a voucher takes only one of the two."""
    back = ledger.drugs_returned(reqs, t.voucher_lines, t.stock_lots)
    return ledger.prescriptions_reduced(reqs, back["voucher_lines"], back["stock_lots"])


def _orders(reqs: DataFrame, t: Tables) -> dict[str, DataFrame]:
    merged = verdicts.merge_service_orders(reqs, t.stays, t.services, t.treatments, t.service_orders, t.patients)
    return ledger.orders_merged(merged.checkpoint(eager=True), reqs, t.stays, t.service_orders)


def _sheets(reqs: DataFrame, t: Tables) -> dict[str, DataFrame]:
    """Accepted sheets, then the prescriptions and orders inside them, which may refer to the new sheets.

    A refused sheet's prescriptions and orders aren't looked at; a refused one inside doesn't undo its sheet.
    """
    posted = verdicts.post_treatment_sheets(reqs, t.stays, t.staff, t.beds, t.treatments).checkpoint(eager=True)
    accepted = reqs.join(posted.where("status = 'success'"), "request_id", "left_semi").checkpoint(eager=True)
    tables = ledger.sheets_posted(posted, accepted, t.stays, t.treatments, t.beds)
    for kind, handler in (("prescription", _prescriptions), ("service-order", _orders)):
        nested = verdicts.nested_requests(accepted, kind)
        if not nested.isEmpty():
            tables |= handler(nested, t.changed(tables))
    return tables


#: What requests of each kind change, given the tables as they are.
HANDLERS: dict[str, Callable[[DataFrame, Tables], dict[str, DataFrame]]] = {
    "treatment": _sheets,
    "prescription": _prescriptions,
    "service-order": _orders,
    "return-drug": _returns,
    "void-prescription": lambda reqs, t: ledger.prescriptions_voided(reqs, t.stays, t.voucher_lines, t.stock_lots),
    "cancel-service": lambda reqs, t: ledger.services_cancelled(reqs, t.stays, t.service_orders, t.services),
    "void-sheet": lambda reqs, t: ledger.sheets_voided(reqs, t.stays, t.treatments, t.voucher_lines, t.service_orders, t.stock_lots),
    "sign-sheet": lambda reqs, t: ledger.sheets_signed(reqs, t.treatments),
}


def apply_requests(spark: SparkSession, base_dir: str, folder: str, kind: str, inbox: DataFrame | None = None) -> int:
    """Apply all requests of one kind, in arrival order, and publish the changed tables to ``folder``.

    Requests come from ``inbox``, by default the stored one.  The job starts from the newest
    version in ``folder``, so kinds applied one after another see each other's changes.
    Returns the number of the published version.
    """
    ensure_checkpoint_dir_for(spark)
    t = current_tables(spark, base_dir, folder)
    reqs = parsed_requests(t.inbox if inbox is None else inbox, [kind]).checkpoint(eager=True)
    return publish(spark, folder, HANDLERS[kind](reqs, t))
