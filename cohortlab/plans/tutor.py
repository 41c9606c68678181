"""Jobs over the tutor message logs: tutor first tries, identity linkage,
completion reports and feedback."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import workspace
from cohortlab.functions.ordering import time_then_flag
from cohortlab.functions.partitions import deal
from cohortlab.operators import delivery as DL
from cohortlab.operators import linkage as L
from cohortlab.operators import results as RS
from cohortlab.plans import course
from cohortlab.plans.staging import staged
from cohortlab.sources import tutor_logs as TL
from cohortlab.sources.attempt_log import without_copies
from cohortlab.tables import table

N_SESSIONS = 3
FEEDBACK_SESSIONS = 1


def messages(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "messages", lambda: TL.messages(documents(spark, base)))


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The tutor exports, dealt over many partitions for parsing."""
    return deal(table(spark, base, "tutor_logs"), ("log_id",))


def tutor_questions(spark: SparkSession, base: str, n_sessions: int) -> DataFrame:
    q = RS.question_titles(course.skills(spark, base), n_sessions)
    return q.withColumn("title_lower", F.lower("title"))


def tutor_grid(msgs: DataFrame, questions: DataFrame) -> DataFrame:
    """Account x skill x session grid of first batches.

    The first batch is the earliest time among a cell's answers; it is correct
    only when every answer at that time is correct: ordering by (ts, correct)
    with false first finds both with one ``min_by``, a hash aggregation.
    """
    q = questions.select(F.col("title_lower").alias("problem"), "skill", "session")
    answers = msgs.where(F.col("correct").isNotNull()).join(q, "problem")
    order = time_then_flag(F.col("ts"), F.col("correct"))
    firsts = answers.groupBy("account_id", "skill", "session").agg(
        F.min_by("ts", order).alias("first_ts"), F.min_by("correct", order).alias("correct")
    ).select("account_id", "skill", "session", F.lit(True).alias("answered"), "correct", "first_ts")
    people = msgs.select("account_id").distinct()
    return RS.result_grid(people, questions, firsts, key="account_id")


def feedback_grid(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "tutor_results_1",
                  lambda: tutor_grid(messages(spark, base), tutor_questions(spark, base, FEEDBACK_SESSIONS)))


def tutor_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Parse the XML exports into the messages table (the staged table every tutor
    job reads, written once per session); unreadable documents are reported."""
    out = messages(spark, base)
    folder = workspace.run_folder(spark, "tutor_log_ingest")
    TL.unreadable(documents(spark, base)).write.mode("overwrite").parquet(f"{folder}/unreadable_documents")
    return out.select(*TL.MESSAGE_COLUMNS)


def tutor_first_try_results(spark: SparkSession, base: str) -> DataFrame:
    g = tutor_grid(messages(spark, base), tutor_questions(spark, base, N_SESSIONS))
    return g.select("account_id", "skill", "session", "answered", "correct", "first_ts")


def batch_intervals(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "batch_intervals", lambda: L.batch_intervals(messages(spark, base)))


def _scores(spark: SparkSession, base: str, best: int | None = None) -> DataFrame:
    questions = tutor_questions(spark, base, N_SESSIONS)
    asked = course.answers(spark, base).join(questions, F.col("activity") == F.col("title"), "left_semi")
    attempts = asked.select("row_id", "participant_id", "ts", "activity", "correct")
    return L.link_scores(batch_intervals(spark, base), questions, attempts, best=best)


def link_scores(spark: SparkSession, base: str) -> DataFrame:
    """All pairs with a match; they aren't staged, as they far outgrow the logs."""
    return _scores(spark, base)


def link_identities(spark: SparkSession, base: str) -> DataFrame:
    """The best link of each account, judged by its two best scores."""
    return L.link_identities(staged(spark, base, "best_scores", lambda: _scores(spark, base, best=2)))


def rekey_attempts(spark: SparkSession, base: str) -> DataFrame:
    return without_copies(L.rekey_attempts(course.answers(spark, base), link_identities(spark, base)))


def link_residuals(spark: SparkSession, base: str) -> DataFrame:
    accounts = messages(spark, base).select("account_id").distinct()
    people = course.answers(spark, base).select("participant_id").distinct()
    folder = workspace.run_folder(spark, "link_residuals")
    links = workspace.materialize(link_identities(spark, base), f"{folder}/identities")
    out = workspace.materialize(L.link_residuals(accounts, people, links), f"{folder}/residuals")
    counts = out.groupBy("side").count().collect()
    n = {r["side"]: r["count"] for r in counts}
    linked = links.where("reliable").count()
    workspace.write_report(spark, folder, "link_residuals", {
        "accounts": linked + n.get("account", 0), "linked_accounts": linked,
        "unlinked_accounts": n.get("account", 0), "unclaimed_pseudonyms": n.get("pseudonym", 0),
    })
    return out


def _feedback_progress(spark, base):
    n_cells = course.n_skills(spark, base) * FEEDBACK_SESSIONS
    return RS.participant_progress(feedback_grid(spark, base), n_cells, key="account_id"), n_cells


def completion_report(spark: SparkSession, base: str) -> DataFrame:
    p, n_cells = _feedback_progress(spark, base)
    return DL.completion_report(p, n_cells)


def enrich_completion(spark: SparkSession, base: str) -> DataFrame:
    from cohortlab.plans import roster
    return DL.enrich_completion(completion_report(spark, base), roster.cleaned(spark, base))


def write_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Write the enriched report partitioned by region; rows without a region are left out."""
    folder = workspace.run_folder(spark, "write_by_region")
    return DL.write_by_region(enrich_completion(spark, base), f"{folder}/by_region")


def feedback(spark: SparkSession, base: str) -> DataFrame:
    g = feedback_grid(spark, base)
    p, _ = _feedback_progress(spark, base)
    fin = g.join(p.where("finished").select("account_id"), "account_id", "left_semi")
    mastery = RS.skill_mastery(fin, key="account_id")
    scores = RS.competency_scores(mastery, course.skills(spark, base), key="account_id")
    return DL.compose_feedback(scores, course.skills(spark, base), table(spark, base, "feedback_templates"))


def compose_feedback(spark: SparkSession, base: str) -> DataFrame:
    return feedback(spark, base)


def pending_deliveries(spark: SparkSession, base: str) -> DataFrame:
    out = DL.pending_deliveries(feedback(spark, base), table(spark, base, "delivery_ledger"),
                                table(spark, base, "platform_users"))
    folder = workspace.run_folder(spark, "pending_deliveries")
    staged_out = workspace.materialize(out, f"{folder}/pending")
    staged_out.where(~F.col("mapped")).write.mode("overwrite").parquet(f"{folder}/unmapped_accounts")
    return staged_out


def reminder_list(spark: SparkSession, base: str) -> DataFrame:
    """Everyone who hasn't finished the first session, with their platform user and what is missing."""
    p, n_cells = _feedback_progress(spark, base)
    return DL.reminder_list(p, table(spark, base, "platform_users"), n_cells)


def report_files_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the course's hand-over files as CSV: identity links, unlinked accounts, completion
    report, platform accounts and enrolments.  Returns their records as read back."""
    from cohortlab.plans import roster
    folder = workspace.run_folder(spark, "report_files_export")
    links = workspace.materialize(link_identities(spark, base), f"{folder}/identities")
    accounts = messages(spark, base).select("account_id").where(F.col("account_id").isNotNull()).distinct()
    unlinked = accounts.join(links.where("accepted"), "account_id", "left_anti") \
        .join(links.select("account_id", "score"), "account_id", "left")
    files = {
        "links": (links.where("reliable"), "account_id", "participant_id"),
        "all_links": (links.where("accepted"), "account_id", "participant_id"),
        "unlinked": (unlinked, "account_id", None),
        "completion": (completion_report(spark, base).orderBy("account_id"), "account_id", "status"),
        "accounts": (roster.provisioning_rows(spark, base), "user_id", "email"),
        "enrolments": (roster.deactivation_rows(spark, base), "user_id", "status"),
    }
    parts = []
    for name, (rows, key, detail) in files.items():
        back = workspace.export_csv(rows, f"{folder}/{name}")
        parts.append(back.select(F.lit(name).alias("file"), F.col(key).alias("id"),
                                 (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail")))
    return reduce(DataFrame.unionByName, parts)
