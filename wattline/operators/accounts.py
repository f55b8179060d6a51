"""Account tables: sign-up audits and identifier lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import checkpoint_dir

# Purpose of the codes that gate registration.
REGISTER = "register"
# Attempts and codes of one email are ordered a day at a time.
CHUNK_SECONDS = 86400


def latest_register_code(attempts: DataFrame, codes: DataFrame) -> DataFrame:
    """Per attempt, the newest 'register' code of the same email issued at or before it.

    An as-of join written as ordered passes instead of attempt-code pairs:
    codes and attempts are unioned and cut into daily chunks per email. Each
    chunk's last code is carried forward over the small (email, day) table,
    and inside a chunk each attempt takes the last code seen before it (ties
    in time go to the code, then to the greater id). A busy email is spread
    over its days instead of sitting in one task.
    """
    code_type = "struct<code_id:bigint,code_value:string,used:boolean,expires_at:timestamp>"
    code_rows = codes.filter(F.col("purpose") == REGISTER).select(
        "email", F.col("created_at").alias("_t"), F.lit(0).alias("_kind"), F.col("id").alias("_tie"),
        F.struct(F.col("id").alias("code_id"), F.col("code").alias("code_value"), "used", "expires_at")
         .alias("_code"),
        F.lit(None).cast("bigint").alias("seq"))
    attempt_rows = attempts.select(
        "email", F.col("attempted_at").alias("_t"), F.lit(1).alias("_kind"), F.col("seq").alias("_tie"),
        F.lit(None).cast(code_type).alias("_code"), "seq")
    both = code_rows.unionByName(attempt_rows).withColumn(
        "_chunk", F.floor(F.unix_seconds("_t") / CHUNK_SECONDS))
    order = F.struct("_t", "_kind", "_tie")
    per_chunk = (both.filter(F.col("_kind") == 0).groupBy("email", "_chunk")
                 .agg(F.max(F.struct(order.alias("o"), "_code")).alias("_m"))
                 .select("email", "_chunk", F.col("_m._code").alias("_chunk_last")))
    earlier = Window.partitionBy("email").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("email", "_chunk").orderBy("_t", "_kind", "_tie") \
        .rowsBetween(Window.unboundedPreceding, 0)
    attempts_with = (both.withColumn("_last", F.last("_code", ignorenulls=True).over(within))
                     .filter(F.col("_kind") == 1))
    # Chunks with no code of their own still get the code carried from earlier days.
    carried_all = (attempts_with.select("email", "_chunk").distinct()
                   .join(per_chunk.select("email", "_chunk", F.lit(True).alias("_has")), ["email", "_chunk"],
                         "left"))
    chunk_codes = per_chunk.select("email", "_chunk").unionByName(
        carried_all.filter(F.col("_has").isNull()).select("email", "_chunk")).distinct()
    carried = chunk_codes.join(per_chunk, ["email", "_chunk"], "left").select(
        "email", "_chunk", F.last("_chunk_last", ignorenulls=True).over(earlier).alias("_carried"))
    out = attempts_with.join(carried, ["email", "_chunk"], "left")
    return out.select("seq", F.coalesce("_last", "_carried").alias("_code")).select("seq", "_code.*")


def _greedy_accept(candidates: DataFrame) -> DataFrame:
    """Candidates accepted in order: each one unless an earlier accepted one shares
    its email or username.

    Rounds run until no candidate is left: a candidate that is the earliest
    remaining one for both its email and its username is accepted, and later
    candidates sharing a key with it are dropped. Each round accepts at least
    the earliest remaining candidate; real data needs two or three rounds.
    """
    checkpoint_dir(candidates.sparkSession)
    remaining = candidates.select("seq", "ord", "email", "username")
    accepted = None
    while True:
        first_email = remaining.groupBy("email").agg(F.min("ord").alias("_fe"))
        first_user = remaining.groupBy("username").agg(F.min("ord").alias("_fu"))
        marked = (remaining.join(first_email, "email").join(first_user, "username")
                  .withColumn("_win", (F.col("ord") == F.col("_fe")) & (F.col("ord") == F.col("_fu"))))
        marked = marked.checkpoint(eager=True)
        won = marked.filter("_win").select("seq", "ord", "email", "username")
        if won.isEmpty():
            break
        accepted = won if accepted is None else accepted.unionByName(won)
        by_email = won.select("email", F.col("ord").alias("_ae"))
        by_user = won.select("username", F.col("ord").alias("_au"))
        rest = (marked.filter(~F.col("_win")).select("seq", "ord", "email", "username")
                .join(by_email, "email", "left").join(by_user, "username", "left")
                .filter(F.col("_ae").isNull() & F.col("_au").isNull())
                .select("seq", "ord", "email", "username"))
        remaining = rest.checkpoint(eager=True)
        if remaining.isEmpty():
            break
    if accepted is None:
        return candidates.select("seq", "ord", "email", "username").limit(0)
    return accepted


def audit_signups(attempts: DataFrame, codes: DataFrame, users: DataFrame) -> DataFrame:
    """Classifies registration attempts in order (attempted_at, seq).

    Outcome, first that holds: no_code, used, expired, wrong_code,
    email_taken, username_taken, accepted. Earlier accepted attempts count:
    they take their email and username, and mark used every register code of
    their email carrying the code they used. Emails and usernames compare
    exactly. Columns: seq, email, outcome, code_id.
    """
    ordered = attempts.withColumn("ord", F.struct("attempted_at", "seq"))
    code = latest_register_code(attempts, codes)
    rows = ordered.join(code, "seq", "left")
    taken_emails = users.select("email").distinct().withColumn("_email_taken", F.lit(True))
    taken_names = users.select("username").distinct().withColumn("_name_taken", F.lit(True))
    rows = (rows.join(taken_emails, "email", "left").join(taken_names, "username", "left")
            .withColumns({"_email_taken": F.coalesce("_email_taken", F.lit(False)),
                          "_name_taken": F.coalesce("_name_taken", F.lit(False))}))
    static_ok = (F.col("code_id").isNotNull() & ~F.coalesce(F.col("used"), F.lit(False))
                 & ~(F.col("expires_at") < F.col("attempted_at"))
                 & (F.col("code") == F.col("code_value"))
                 & ~F.col("_email_taken") & ~F.col("_name_taken"))
    accepted = _greedy_accept(rows.filter(static_ok))
    acc_email = accepted.select("email", F.col("ord").alias("_acc_email_ord"),
                                F.col("seq").alias("_acc_seq"))
    acc_code = accepted.join(attempts.select("seq", F.col("code").alias("_acc_code")), "seq") \
        .select("email", "_acc_code")
    acc_name = accepted.select("username", F.col("ord").alias("_acc_name_ord"))
    rows = (rows.join(acc_email, "email", "left").join(acc_name, "username", "left")
            .join(acc_code, "email", "left"))
    earlier_email = F.coalesce(F.col("_acc_email_ord") < F.col("ord"), F.lit(False))
    earlier_name = F.coalesce(F.col("_acc_name_ord") < F.col("ord"), F.lit(False))
    used_now = F.coalesce(F.col("used"), F.lit(False)) | (earlier_email & F.coalesce(
        F.col("_acc_code") == F.col("code_value"), F.lit(False)))
    outcome = (F.when(F.col("code_id").isNull(), F.lit("no_code"))
               .when(used_now, F.lit("used"))
               .when(F.col("expires_at") < F.col("attempted_at"), F.lit("expired"))
               .when(~F.coalesce(F.col("code") == F.col("code_value"), F.lit(False)), F.lit("wrong_code"))
               .when(F.col("_email_taken") | earlier_email, F.lit("email_taken"))
               .when(F.col("_name_taken") | earlier_name, F.lit("username_taken"))
               .otherwise(F.lit("accepted")))
    return rows.select("seq", "email", outcome.alias("outcome"), "code_id")


def resolve_accounts(identifiers: DataFrame, users: DataFrame) -> DataFrame:
    """Accounts whose email or username equals an identifier exactly.

    Each user contributes its email and its username as lookup keys, so the
    lookup is an equi-join rather than an OR condition.
    """
    keys = users.select(F.col("id").alias("user_id"), "username", "email", "role",
                        F.explode(F.array_distinct(F.array("email", "username"))).alias("identifier"))
    return (identifiers.select("identifier").filter(F.col("identifier").isNotNull()).distinct()
            .join(keys, "identifier")
            .select("identifier", "user_id", "username", "email", "role"))
