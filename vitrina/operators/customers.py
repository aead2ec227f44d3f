"""Customers: matching by canonical phone, profiles, sign-up decisions and session access rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.phones import canonical_phone
from vitrina.functions.positions import dense_rank
from vitrina.operators.quality import one_per_seq, signup_checks

#: A session token is valid for this long after it was issued.
SESSION_HOURS = 2


def account_by_phone(users: DataFrame) -> DataFrame:
    """Canonical phone -> the account a login reaches: the lowest user id holding that number."""
    return users.groupBy(canonical_phone(F.col("phone")).alias("phone")).agg(F.min("id").alias("user_id"))


def match_by_phone(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Every login attempt (one per seq) with its canonical phone and the customer it reaches."""
    a = one_per_seq(attempts).select("seq", canonical_phone(F.col("phone")).alias("phone"))
    return a.join(account_by_phone(users), "phone", "left").select("seq", "phone", "user_id")


def attach_profiles(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests that carry a user id, with that customer's current profile (nulls when gone)."""
    profiles = users.select(F.col("id").alias("user_id"), "phone", "name", "is_admin", "created_at")
    return requests.filter(F.col("user_id").isNotNull()).select("seq", "user_id").join(profiles, "user_id", "left").select(
        "seq", "user_id", "phone", "name", "is_admin", "created_at"
    )


def audit_access(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Label every request: no_session, expired, unknown_user, forbidden or allowed (first that applies).

    Admin rights come from the current users row, never from the token.
    """
    admins = users.select(F.col("id").alias("user_id"), F.col("is_admin").alias("u_admin"), F.lit(True).alias("u_known"))
    r = requests.select("seq", "ts", "user_id", "issued_at", "admin_only").join(admins, "user_id", "left")
    expired = F.col("ts") >= F.col("issued_at") + F.expr(f"INTERVAL {SESSION_HOURS} HOURS")
    label = (
        F.when(F.col("user_id").isNull() | F.col("issued_at").isNull(), "no_session")
        .when(expired, "expired")
        .when(F.col("u_known").isNull(), "unknown_user")
        .when(F.col("admin_only") & ~F.col("u_admin"), "forbidden")
        .otherwise("allowed")
    )
    return r.select("seq", label.alias("label"))


def allowed_requests(requests: DataFrame, users: DataFrame, route: str) -> DataFrame:
    """Requests of one route that the access rules allow."""
    r = requests.filter(F.col("route") == route)
    ok = audit_access(r, users).filter(F.col("label") == "allowed").select("seq")
    return r.join(ok, "seq", "left_semi")


def signup_decisions(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Every sign-up (one per seq): reason (null when accepted), canonical phone, trimmed name, ts.

    A phone is taken when an existing customer or an earlier accepted sign-up has
    the same canonical number; among valid sign-ups of one new number the lowest
    seq wins.
    """
    c = signup_checks(signups).withColumn(
        "phone", F.when(F.col("phone_ok").isNotNull(), canonical_phone(F.col("phone_ok")))
    )
    existing = users.select(canonical_phone(F.col("phone")).alias("phone")).distinct().withColumn("taken", F.lit(True))
    firsts = (
        c.filter(F.col("reason").isNull()).join(existing, "phone", "left_anti")
        .groupBy("phone").agg(F.min("seq").alias("first_seq"))
    )
    d = c.join(existing, "phone", "left").join(firsts, "phone", "left")
    reason = F.coalesce(
        F.col("reason"), F.when(F.col("taken") | (F.col("first_seq") != F.col("seq")), F.lit("phone_taken"))
    )
    return d.select("seq", "ts", reason.alias("reason"), "phone", F.col("name_ok").alias("name"))


def new_customers(decisions: DataFrame, users: DataFrame, above: int | None = None) -> DataFrame:
    """Accepted sign-ups as customers, with their ``seq``; new ids follow ``above``, or else the largest existing one, without gaps, in seq order."""
    top = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"] if above is None else above
    accepted = dense_rank(decisions.filter(F.col("reason").isNull()), "seq", "rank")
    return accepted.select(
        (F.lit(top) + F.col("rank").cast("bigint")).alias("id"), "seq", "phone", "name", F.lit(False).alias("is_admin"), F.col("ts").alias("created_at")
    )


def register_customers(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Decide every sign-up: accepted as a new customer, or rejected with the first failing reason."""
    d = signup_decisions(signups, users)
    return d.select("seq", F.col("reason").isNull().alias("accepted"), "reason", "phone")


def canonical_phone_collisions(users: DataFrame) -> DataFrame:
    """Canonical phones held by two or more customers, with the account a login reaches."""
    keyed = users.select(canonical_phone(F.col("phone")).alias("phone"), "id")
    shared = keyed.groupBy("phone").agg(F.count(F.lit(1)).alias("user_count")).filter(F.col("user_count") >= 2)
    return (
        keyed.join(shared.select("phone"), "phone", "left_semi")
        .groupBy("phone")
        .agg(F.count(F.lit(1)).alias("user_count"), F.min("id").alias("kept_user_id"),
             F.array_sort(F.collect_list("id")).alias("user_ids"))
    )


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """``(user_id, kept_user_id)`` of every account whose phone a lower account has, too.

    Phones are compared in canonical form; one without a digit is nobody's.
    """
    phone = canonical_phone(F.col("phone"))
    keyed = users.select(F.col("id").alias("user_id"), phone.alias("phone")).filter(F.col("phone").rlike("[0-9]"))
    kept = keyed.groupBy("phone").agg(F.min("user_id").alias("kept_user_id"))
    return keyed.join(kept, "phone").filter("user_id <> kept_user_id").select("user_id", "kept_user_id")


def merge_carts(carts: DataFrame, products: DataFrame, duplicates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Carts after the lines of ``duplicates`` moved to the accounts kept: (next carts, moved lines with whether each ``counts``).

    Lines are moved one account after the other, and each sum is capped at the stock.  As
    quantities are positive, that is the capped sum of all of them.  Lines of products that are
    missing or out of stock are dropped.
    """
    stock = products.filter("stock_quantity > 0").select(F.col("id").alias("product_id"), F.col("stock_quantity").alias("stock"))
    moved = carts.join(duplicates, "user_id").join(stock, "product_id", "left").withColumn("counts", F.col("stock").isNotNull())
    added = moved.filter("counts").groupBy(F.col("kept_user_id").alias("user_id"), "product_id").agg(
        F.sum("quantity").alias("added"), F.first("stock").alias("stock"),
        F.min("created_at").alias("first_at"), F.max("updated_at").alias("last_at"),
    )
    kept = carts.join(duplicates, "user_id", "left_anti").join(added, ["user_id", "product_id"], "full_outer")
    total = F.least(F.coalesce("quantity", F.lit(0)) + F.col("added"), F.col("stock"))
    return kept.select(
        "user_id", "product_id", F.coalesce(total, "quantity").cast("int").alias("quantity"),
        F.coalesce("created_at", "first_at").alias("created_at"), F.greatest("updated_at", "last_at").alias("updated_at"),
    ), moved.select("user_id", "counts")
