"""Jobs over the staff roster, the organisation catalogue and platform users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import workspace
from cohortlab.operators import roster as RO
from cohortlab.plans.staging import staged
from cohortlab.tables import table

PSEUDONYM_KEY = "course-key-2026"
ROSTER_MANIPULATIONS = ["reminder_mail", "manager_briefing"]
LEARN_DOMAIN = "learn.example.org"
COURSE_ID = "AW2026"


def cleaned(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "roster", lambda: RO.clean_roster(table(spark, base, "staff_roster"))[0])


def pseudonyms(spark: SparkSession, base: str) -> DataFrame:
    return RO.pseudonymise(cleaned(spark, base), PSEUDONYM_KEY)


def versions(spark: SparkSession, base: str) -> DataFrame:
    flags = RO.assign_hash(cleaned(spark, base), ROSTER_MANIPULATIONS)
    return flags.where(F.col("manipulation") == "reminder_mail").select(
        "code", F.when(F.col("flag"), "reminder_mail").otherwise("default").alias("version"))


def clean_roster(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned roster; rows before and after the contractor filter are recorded."""
    df, before, after = RO.clean_roster(table(spark, base, "staff_roster"))
    folder = workspace.run_folder(spark, "clean_roster")
    out = workspace.materialize(df, f"{folder}/roster")
    workspace.write_report(spark, folder, "clean_roster",
                           {"rows_before": before.get["rows"], "rows_after": after.get["rows"]})
    return out


def clean_directory(spark: SparkSession, base: str) -> DataFrame:
    """Directory rows with reject reasons; rejects per reason and kept departments are recorded."""
    d = RO.clean_directory(cleaned(spark, base))
    folder = workspace.run_folder(spark, "clean_directory")
    out = workspace.materialize(d, f"{folder}/directory")
    rejects = {r["reason"]: r["count"] for r in out.where("reason is not null").groupBy("reason").count().collect()}
    n_dept = out.where("reason is null").select(F.count_distinct("department")).first()[0]
    workspace.write_report(spark, folder, "clean_directory", {"rejects": rejects, "departments": n_dept})
    return out


def pseudonymise_roster(spark: SparkSession, base: str) -> DataFrame:
    return pseudonyms(spark, base)


def assign_hash(spark: SparkSession, base: str) -> DataFrame:
    return RO.assign_hash(cleaned(spark, base), ROSTER_MANIPULATIONS)


def provisioning_rows(spark: SparkSession, base: str) -> DataFrame:
    return RO.provisioning_rows(pseudonyms(spark, base).select(F.col("pseudonym").alias("id")), LEARN_DOMAIN)


def deactivation_rows(spark: SparkSession, base: str) -> DataFrame:
    ids = table(spark, base, "platform_users").where(F.col("login_id").isNotNull()).select(
        F.col("login_id").alias("id")).distinct()
    return RO.deactivation_rows(ids, COURSE_ID)


def chunk_recipients(spark: SparkSession, base: str) -> DataFrame:
    return RO.chunk_recipients(versions(spark, base))


def lookup_contacts(spark: SparkSession, base: str) -> DataFrame:
    mapping = pseudonyms(spark, base).join(cleaned(spark, base).select("code", "email"), "code")
    return RO.lookup_contacts(table(spark, base, "delivery_ledger"), mapping)


def lookup_pseudonyms(spark: SparkSession, base: str) -> DataFrame:
    """Raw roster emails (contractors included) looked up in the cleaned roster."""
    people = cleaned(spark, base).select("code", "email").join(pseudonyms(spark, base), "code")
    return RO.lookup_pseudonyms(table(spark, base, "staff_roster").select("email"), people,
                                versions(spark, base), LEARN_DOMAIN)


def normalise_names(spark: SparkSession, base: str) -> DataFrame:
    names = table(spark, base, "staff_roster").select(F.regexp_replace("org_unit", r"^\s+|\s+$", "").alias("name")) \
        .unionByName(table(spark, base, "org_units").select("name"))
    return RO.normalise_names(names)


def matches(spark: SparkSession, base: str) -> DataFrame:
    """Units of all staff, contractors included, matched to the catalogue."""
    return RO.match_abbreviations(RO.stripped_roster(table(spark, base, "staff_roster")), table(spark, base, "org_units"))


def match_abbreviations(spark: SparkSession, base: str) -> DataFrame:
    return matches(spark, base).select("division", "org_unit", "unit_name", "level")


def resolve_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    return RO.resolve_hierarchy(cleaned(spark, base), matches(spark, base), table(spark, base, "org_units"))


def organisation_headcount(spark: SparkSession, base: str) -> DataFrame:
    """Staff numbers of every unit, directly and with all units below, and staff without a known unit."""
    return RO.organisation_headcount(cleaned(spark, base), matches(spark, base), table(spark, base, "org_units"))


def merge_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return RO.merge_vocabulary(table(spark, base, "feedback_templates"))
