"""Staff rosters: cleaning, pseudonyms, assignment, contact lookups and org units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from cohortlab import workspace
from cohortlab.functions.hashing import hmac_sha256_hex, sha1_base64_parity
from cohortlab.functions.names import normalise_tokens, tokens_abbreviate
from cohortlab.functions.text import strip, strip_to_null

ROSTER_COLUMNS = ["code", "national_id", "last_name", "first_name", "org_no", "org_unit",
                  "email", "contractor", "division", "region"]


def stripped_roster(roster: DataFrame) -> DataFrame:
    """Every column without surrounding white space; empty becomes null.

    Raises ``ValueError`` with the names of required columns that the roster lacks.
    """
    missing = [c for c in ROSTER_COLUMNS if c not in roster.columns]
    if missing:
        raise ValueError(f"the roster lacks the columns {', '.join(missing)}")
    return roster.select(*[strip_to_null(c).alias(c) for c in ROSTER_COLUMNS])


def clean_roster(roster: DataFrame, marker: str = "Ja") -> tuple[DataFrame, Observation, Observation]:
    """Strip every column (empty becomes null), drop contractors, keep distinct rows.

    Rows whose stripped contractor equals ``marker`` are dropped; a missing
    marker is kept.  Two observations count rows before and after the filter
    while the result is computed.
    """
    before, after = Observation("roster_before"), Observation("roster_after")
    stripped = stripped_roster(roster).observe(before, F.count(F.lit(1)).alias("rows"))
    kept = stripped.where(~F.col("contractor").eqNullSafe(F.lit(marker))) \
        .observe(after, F.count(F.lit(1)).alias("rows"))
    return kept.distinct(), before, after


def clean_directory(people: DataFrame) -> DataFrame:
    """Directory view with the first reject reason: 'null', 'dash', 'account_length', or null (kept)."""
    d = people.select("first_name", "last_name", F.col("code").alias("account"), F.col("org_unit").alias("department"))
    any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in d.columns]) == 1
    reason = F.when(any_null, "null").when(F.col("department") == "-", "dash") \
        .when(F.length("account") != 5, "account_length")
    return d.withColumn("reason", reason)


def pseudonymise(codes: DataFrame, key: str, prefix: str = "p", length: int = 12) -> DataFrame:
    """Stable keyed pseudonym per distinct code: prefix + first ``length`` hex
    characters of HMAC-SHA-256(key, code)."""
    return codes.select("code").where(F.col("code").isNotNull()).distinct().select(
        "code", F.concat(F.lit(prefix), F.substring(hmac_sha256_hex(F.col("code"), key), 1, length)).alias("pseudonym")
    )


def assign_hash(codes: DataFrame, manipulations: list[str]) -> DataFrame:
    """Treatment flag per code and manipulation from the parity of base64(SHA-1(code + name))[0]."""
    m = F.explode(F.array(*[F.lit(x) for x in manipulations])).alias("manipulation")
    return codes.select("code").where(F.col("code").isNotNull()).distinct().select("code", m).select(
        "code", "manipulation", sha1_base64_parity(F.concat("code", "manipulation")).alias("flag")
    )


def provisioning_rows(ids: DataFrame, domain: str, provider: str = "saml",
                      first_name: str = "Course", last_name: str = "Participant") -> DataFrame:
    """Account table for the learning platform: one active account per ID."""
    return ids.select(
        F.col("id").alias("user_id"), F.col("id").alias("login_id"),
        F.lit(provider).alias("authentication_provider_id"),
        F.lit(first_name).alias("first_name"), F.lit(last_name).alias("last_name"),
        F.concat(F.col("id"), F.lit("@" + domain)).alias("email"),
        F.lit("active").alias("status"),
    )


def deactivation_rows(ids: DataFrame, course: str) -> DataFrame:
    """Enrolment rows that set every listed user inactive in ``course``."""
    return ids.select(
        F.lit(course).alias("course_id"), F.col("id").alias("user_id"),
        F.lit("student").alias("role"), F.lit("inactive").alias("status"),
    )


def chunk_recipients(members: DataFrame, size: int = 500) -> DataFrame:
    """Split each version's members into the same number of chunks, c = largest // size + 1.

    Members are ordered ascending; the first (n mod c) chunks get one extra.
    The codes are written once, sorted over range partitions, each with its
    partition and its row number there.  A position is then the row number
    plus the sizes of the partitions before, so no task holds a whole version.
    Each chunk's member list is bounded by about ``size``.
    """
    row_bits = 33  # monotonically_increasing_id: partition number above, row number below
    m = members.select("version", "code").where(F.col("code").isNotNull()).distinct() \
        .repartitionByRange("version", "code").sortWithinPartitions("version", "code") \
        .withColumn("_id", F.monotonically_increasing_id()) \
        .select("version", "code", F.shiftright("_id", row_bits).alias("_part"),
                F.col("_id").bitwiseAND((1 << row_bits) - 1).alias("_row"))
    m = workspace.materialize(m, workspace.run_folder(members.sparkSession, "ordered_recipients"))
    ranges = m.groupBy("version", "_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_first"))
    before = Window.partitionBy("version").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("version", "_part", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_off"))
    numbered = m.join(offsets, ["version", "_part"]).withColumn("p", F.col("_off") + F.col("_row"))
    sizes = m.groupBy("version").agg(F.count(F.lit(1)).alias("n"))
    c = sizes.agg(F.max("n")).scalar() / F.lit(size)
    chunks = F.floor(c).cast("bigint") + 1
    placed = numbered.join(sizes, "version").withColumn("_c", chunks)
    q = F.floor(F.col("n") / F.col("_c"))
    r = F.col("n") - q * F.col("_c")
    big = r * (q + 1)
    chunk = F.when(F.col("p") < big, F.floor(F.col("p") / (q + 1))) \
        .otherwise(r + F.floor((F.col("p") - big) / F.greatest(q, F.lit(1))))
    return placed.withColumn("chunk", (chunk + 1).cast("int")).groupBy("version", "chunk").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.array_join(F.array_sort(F.collect_list("code")), ", ").alias("members"),
    )


def lookup_contacts(listed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Roster email per listed participant from the pseudonym before '@'.

    ``mapping`` has (pseudonym, code, email); several rows per pseudonym
    resolve to the lowest code.
    """
    m = mapping.groupBy("pseudonym").agg(F.min(F.struct("code", "email")).alias("_m"))
    ids = listed.select("participant_id").distinct()
    return ids.join(m, F.substring_index("participant_id", "@", 1) == F.col("pseudonym"), "left").select(
        "participant_id", F.col("_m.email").alias("email"), F.col("pseudonym").isNotNull().alias("found")
    )


def lookup_pseudonyms(emails: DataFrame, people: DataFrame, versions: DataFrame, domain: str, size: int = 500) -> DataFrame:
    """Lists of pseudonymous addresses for work emails, one after another for each course version.

    ``emails`` has a raw ``email`` column; it is stripped and compared
    case-insensitively with the roster (people: code, email, pseudonym); the
    matching row with the lowest code wins.  People without a version have the
    ``default`` one.  Lists are ordered, hold each address once and about
    ``size`` at most; emails that nobody has are listed in the same way, with
    ``found`` false and no version.
    """
    want = emails.select(strip("email").alias("email")).where(F.col("email").isNotNull() & (F.col("email") != "")).distinct()
    roster = people.where(F.col("email").isNotNull()).groupBy(F.lower("email").alias("_e")).agg(
        F.min(F.struct("code", "pseudonym")).alias("_p"))
    hit = want.join(roster, F.lower("email") == F.col("_e"), "left")
    # A version's name gets a mark ahead, so that none can be taken for the missing ones.
    listed = hit.join(versions, hit["_p.code"] == versions["code"], "left").select(
        F.when(F.col("_p").isNull(), "").otherwise(F.concat(F.lit("="), F.coalesce("version", F.lit("default")))).alias("version"),
        F.when(F.col("_p").isNull(), F.col("email")).otherwise(F.concat("_p.pseudonym", F.lit("@" + domain))).alias("code"))
    return chunk_recipients(listed, size).select(
        F.when(F.col("version") != "", F.substring("version", 2, 1 << 30)).alias("version"),
        (F.col("version") != "").alias("found"), "chunk", "n", F.col("members").alias("addresses"))


def normalise_names(names: DataFrame) -> DataFrame:
    """Distinct names with their normalised token arrays."""
    return names.select("name").where(F.col("name").isNotNull()).distinct().select(
        "name", normalise_tokens("name").alias("tokens"))


def match_abbreviations(wanted: DataFrame, units: DataFrame) -> DataFrame:
    """Match (division, org_unit) names to catalogue units of the same branch.

    A match has equal tokens, or equally many tokens each a prefix of the
    unit's token at the same position; the unit with the smallest catalogue
    position wins.
    """
    w = wanted.select("division", "org_unit").distinct().withColumn("rt", normalise_tokens("org_unit"))
    u = units.select(F.col("branch").alias("division"), F.col("name").alias("unit_name"), "level", "pos", "unit_id",
                     normalise_tokens("name").alias("ut"))
    cand = w.join(u, "division").where(tokens_abbreviate(F.col("rt"), F.col("ut")))
    best = cand.groupBy("division", "org_unit").agg(F.min(F.struct("pos", "unit_name", "level", "unit_id")).alias("_b"))
    return w.join(best, ["division", "org_unit"], "left").select(
        "division", "org_unit", F.col("_b.unit_name").alias("unit_name"), F.col("_b.level").alias("level"),
        F.col("_b.unit_id").alias("unit_id"),
    )


def unit_paths(units: DataFrame) -> DataFrame:
    """Per unit: the names of its level 1, 2 and 3 ancestors (itself included).

    A parent is looked up by name within the unit's branch, one level up; the
    tree has three levels, so two self-joins flatten it.
    """
    u = units.select("unit_id", "branch", "level", "name", "parent")
    up = units.select(F.col("branch").alias("_br"), F.col("name").alias("_pn"), F.col("level").alias("_pl"),
                      F.col("parent").alias("_pp"), "pos")
    p1 = up.groupBy("_br", "_pn", "_pl").agg(F.min(F.struct("pos", "_pp")).alias("_x")).select(
        "_br", "_pn", "_pl", F.col("_x._pp").alias("_grand"))
    j = u.join(p1, (F.col("branch") == F.col("_br")) & (F.col("parent") == F.col("_pn")) & (F.col("level") - 1 == F.col("_pl")), "left")
    return j.select(
        "unit_id",
        F.when(F.col("level") == 1, F.col("name")).when(F.col("level") == 2, F.col("parent"))
        .otherwise(F.col("_grand")).alias("level1"),
        F.when(F.col("level") == 2, F.col("name")).when(F.col("level") == 3, F.col("parent")).alias("level2"),
        F.when(F.col("level") == 3, F.col("name")).alias("level3"),
    )


def resolve_hierarchy(people: DataFrame, matches: DataFrame, units: DataFrame, unresolved: str = "???") -> DataFrame:
    """Place each person in the organisation tree from the matched unit; all
    three levels are ``unresolved`` when nothing matched."""
    paths = unit_paths(units)
    m = matches.join(paths, "unit_id", "left")
    j = people.join(m, ["division", "org_unit"], "left")
    none = F.col("unit_id").isNull()
    return j.select(
        "code",
        *[F.when(none, F.lit(unresolved)).otherwise(F.col(f"level{i}")).alias(f"level{i}") for i in (1, 2, 3)]
    )


def organisation_headcount(people: DataFrame, matches: DataFrame, units: DataFrame, unresolved: str = "???") -> DataFrame:
    """Distinct people per unit, directly and with all units below it, zeros included.

    A unit's parent is the unit of its branch, one level up, with the name in its ``parent`` column
    (the first in the catalogue).  People whose unit is unknown are counted per division in rows
    named ``unresolved`` without a unit.
    """
    named = units.groupBy(F.col("branch").alias("_b"), (F.col("level") + 1).alias("_l"), F.col("name").alias("_n")).agg(
        F.min_by("unit_id", "pos").alias("parent_id"))
    up = units.join(named, (F.col("branch") == F.col("_b")) & (F.col("level") == F.col("_l")) & (F.col("parent") == F.col("_n"))) \
        .select("unit_id", "parent_id")
    grand = up.select(F.col("unit_id").alias("parent_id"), F.col("parent_id").alias("grand_id"))
    above = units.select("unit_id").join(up, "unit_id", "left").join(grand, "parent_id", "left").select(
        "unit_id", F.explode(F.array_compact(F.array("unit_id", "parent_id", "grand_id"))).alias("above_id"))
    placed = people.where(F.col("code").isNotNull()).select("code", "division", "org_unit").distinct() \
        .join(matches.select("division", "org_unit", "unit_id"), ["division", "org_unit"], "left") \
        .select("code", "division", "unit_id").distinct()
    direct = placed.where(F.col("unit_id").isNotNull()).select("unit_id", "code").distinct()
    n_direct = direct.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n_direct"))
    n_total = direct.join(above, "unit_id").select(F.col("above_id").alias("unit_id"), "code").distinct() \
        .groupBy("unit_id").agg(F.count(F.lit(1)).alias("n_total"))
    known = units.join(n_direct, "unit_id", "left").join(n_total, "unit_id", "left").select(
        F.col("unit_id").cast("bigint"), "branch", F.col("level").cast("int"), "name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_direct", "n_total")])
    lost = placed.where(F.col("unit_id").isNull()).groupBy("division").agg(F.count_distinct("code").alias("n")).select(
        F.lit(None).cast("bigint").alias("unit_id"), F.col("division").alias("branch"), F.lit(None).cast("int").alias("level"),
        F.lit(unresolved).alias("name"), F.col("n").alias("n_direct"), F.col("n").alias("n_total"))
    return known.unionByName(lost)


def merge_vocabulary(texts: DataFrame, col: str = "text") -> DataFrame:
    """Lines of text to a sorted, deduplicated, lower-case vocabulary.

    Lines starting with ';' are comments and are dropped; the rest are stripped
    and lower-cased; a blank line survives as the empty string.
    """
    lines = texts.select(F.explode(F.split(F.col(col), r"\r\n|\r|\n")).alias("line"))
    return lines.where(~F.col("line").startswith(";")).select(F.lower(strip("line")).alias("word")).distinct().orderBy("word")
