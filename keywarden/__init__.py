"""Keywarden audits, explains and repairs primary and foreign keys with Apache Spark."""

from keywarden.model import (
    AuditError,
    ForeignKey,
    KeyTypeError,
    MissingTableError,
    TableKeys,
)
from keywarden.operators.checks import violating_keys
from keywarden.operators.referential import Reference
from keywarden.plans.audit import (
    audit,
    audit_catalog,
    audit_exports,
    audit_jdbc,
    check_results,
    prepare,
    run_audit,
)
from keywarden.plans.purge import purge
from keywarden.plans.repair_plan import plan_repairs
from keywarden.session import build_session
from keywarden.sources.exports import Export
from keywarden.sources.store import ResultStore
from keywarden.sources.tables import CatalogDatabase, ParquetDatabase

__all__ = [
    "AuditError",
    "CatalogDatabase",
    "Export",
    "ForeignKey",
    "KeyTypeError",
    "MissingTableError",
    "ParquetDatabase",
    "Reference",
    "ResultStore",
    "TableKeys",
    "audit",
    "audit_catalog",
    "audit_exports",
    "audit_jdbc",
    "build_session",
    "check_results",
    "plan_repairs",
    "prepare",
    "purge",
    "run_audit",
    "violating_keys",
]
