"""Customer, access and validation queries over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import customers as cust
from vitrina.operators import logins
from vitrina.operators import quality as q
from vitrina.session import new_run_dir
from vitrina.sources.tables import Shop
from vitrina.sources.writes import write_outputs

from vitrina.plans.sql_fragments import BLANK as _BLANK
from vitrina.plans.sql_fragments import canon as canon_sql
from vitrina.plans.sql_fragments import trim as trim_sql
from vitrina.plans.sql_fragments import utf16_len as utf16_len_sql


def match_by_phone(spark: SparkSession, base: str) -> DataFrame:
    """Link every login attempt to a customer by canonical phone."""
    s = Shop(spark, base)
    return cust.match_by_phone(s.login_attempts, s.users)


MATCH_BY_PHONE_SQL = f"""
WITH u AS (SELECT {canon_sql('phone')} AS phone, min(id) AS user_id FROM users GROUP BY 1),
a AS (SELECT DISTINCT seq, {canon_sql('phone')} AS phone FROM login_attempts)
SELECT a.seq, a.phone, u.user_id FROM a LEFT JOIN u ON u.phone = a.phone
"""


def attach_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Add the customer's profile to every request that carries a user id."""
    s = Shop(spark, base)
    return cust.attach_profiles(s.api_requests, s.users)


ATTACH_PROFILES_SQL = """
SELECT r.seq, r.user_id, u.phone, u.name, u.is_admin, u.created_at
FROM api_requests r LEFT JOIN users u ON u.id = r.user_id WHERE r.user_id IS NOT NULL
"""


def audit_access(spark: SparkSession, base: str) -> DataFrame:
    """Label every logged API request by session and admin rules."""
    s = Shop(spark, base)
    return cust.audit_access(s.api_requests, s.users)


AUDIT_ACCESS_SQL = """
SELECT r.seq,
       CASE WHEN r.user_id IS NULL OR r.issued_at IS NULL THEN 'no_session'
            WHEN r.ts >= r.issued_at + INTERVAL 2 HOUR THEN 'expired'
            WHEN u.id IS NULL THEN 'unknown_user'
            WHEN r.admin_only AND NOT u.is_admin THEN 'forbidden'
            ELSE 'allowed' END AS label
FROM api_requests r LEFT JOIN users u ON u.id = r.user_id
"""


def canonical_phone_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose stored phones are one number once canonicalised."""
    return cust.canonical_phone_collisions(Shop(spark, base).users)


CANONICAL_PHONE_COLLISIONS_SQL = f"""
SELECT {canon_sql('phone')} AS phone, count(*) AS user_count, min(id) AS kept_user_id, list(id ORDER BY id) AS user_ids
FROM users GROUP BY 1 HAVING count(*) >= 2
"""


def register_customers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Decide every sign-up: accepted, or rejected with the first failing reason; also writes the next users table."""
    s = Shop(spark, base)
    out = out or new_run_dir(spark, "register_customers")
    d = write_outputs(out, {"decisions": cust.signup_decisions(s.signups, s.users)})["decisions"]
    write_outputs(out, {"users": s.users.unionByName(cust.new_customers(d, s.users).drop("seq"))})
    return d.select("seq", F.col("reason").isNull().alias("accepted"), "reason", "phone")


def _with_quarantine(rows: DataFrame, ok: str, out: str | None, label: str) -> DataFrame:
    """Write cleaned rows, and the rejected ones apart in ``quarantine``; all rows as read back."""
    out = out or new_run_dir(rows.sparkSession, label)
    written = write_outputs(out, {"rows": rows})["rows"]
    write_outputs(out, {"quarantine": written.filter(~F.col(ok))})
    return written


_SIGNUP_CHECKS_SQL = rf"""
s AS (SELECT DISTINCT ON (seq) * FROM signups ORDER BY seq),
c AS (SELECT seq, ts,
        regexp_replace(phone, '[\t\n\x{{0B}}\f\r\p{{Z}}\x{{FEFF}}\-().]', '', 'g') AS stripped,
        {trim_sql('name')} AS tname, name, phone, password_length FROM s),
v AS (SELECT seq, ts, tname,
        CASE WHEN phone IS NOT NULL AND {trim_sql('phone')} <> '' AND regexp_matches(stripped, '^\+?[0-9]+$')
                  AND length(stripped) BETWEEN 8 AND 20 THEN stripped END AS phone_ok,
        CASE WHEN phone IS NULL OR {trim_sql('phone')} = '' OR NOT regexp_matches(stripped, '^\+?[0-9]+$')
                  OR length(stripped) NOT BETWEEN 8 AND 20 THEN 'invalid_phone'
             WHEN name IS NULL OR {utf16_len_sql('tname')} NOT BETWEEN 2 AND 50 OR contains(tname, '<')
                  OR contains(tname, '>') OR NOT regexp_matches(tname, '^([a-zA-Zа-яА-ЯёЁ-]|{_BLANK})+$') THEN 'invalid_name'
             WHEN password_length IS NULL OR password_length NOT BETWEEN 6 AND 128 THEN 'invalid_password'
        END AS reason FROM c)"""

CLEAN_SIGNUPS_SQL = f"""
WITH {_SIGNUP_CHECKS_SQL}
SELECT seq, CASE WHEN reason IS NULL THEN phone_ok END AS phone, CASE WHEN reason IS NULL THEN tname END AS name,
       reason IS NULL AS valid, reason FROM v
"""

REGISTER_CUSTOMERS_SQL = f"""
WITH {_SIGNUP_CHECKS_SQL},
w AS (SELECT seq, reason, CASE WHEN phone_ok IS NOT NULL THEN {canon_sql('phone_ok')} END AS phone FROM v),
existing AS (SELECT DISTINCT {canon_sql('phone')} AS phone FROM users),
firsts AS (SELECT phone, min(seq) AS first_seq FROM w WHERE reason IS NULL AND phone NOT IN (SELECT phone FROM existing)
           GROUP BY phone),
d AS (SELECT w.seq, w.phone,
        COALESCE(w.reason, CASE WHEN w.phone IN (SELECT phone FROM existing) OR f.first_seq <> w.seq
                                THEN 'phone_taken' END) AS reason
      FROM w LEFT JOIN firsts f ON f.phone = w.phone)
SELECT seq, reason IS NULL AS accepted, reason, phone FROM d
"""


def clean_signups(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Phone, name and password-length rules applied to every sign-up; rejected ones are also written to a quarantine."""
    return _with_quarantine(q.clean_signups(Shop(spark, base).signups), "valid", out, "clean_signups")


def clean_login_records(spark: SparkSession, base: str) -> DataFrame:
    """Presence check and canonical phone of every login attempt."""
    return q.clean_login_records(Shop(spark, base).login_attempts)


CLEAN_LOGIN_RECORDS_SQL = f"""
SELECT DISTINCT seq, CASE WHEN phone IS NOT NULL AND phone <> '' THEN {canon_sql('phone')} END AS phone,
       phone IS NOT NULL AND phone <> '' AS valid,
       CASE WHEN phone IS NULL OR phone = '' THEN 'phone_required' END AS reason
FROM login_attempts
"""


def clean_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Order id and status checks of every logged status change."""
    return q.clean_status_changes(Shop(spark, base).api_requests).drop("ts")


_STATUS_ID_SQL = r"TRY_CAST(regexp_extract(target_id, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]*([+-]?[0-9]+)', 1) AS BIGINT)"
CLEAN_STATUS_CHANGES_SQL = f"""
WITH r AS (SELECT seq, CASE WHEN {_STATUS_ID_SQL} >= 1 THEN {_STATUS_ID_SQL} END AS order_id,
                  {trim_sql('status')} AS st FROM api_requests WHERE route = 'PUT /orders/:id/status'),
v AS (SELECT *, CASE WHEN order_id IS NULL THEN 'invalid_id'
                     WHEN st IS NULL OR st NOT IN ('Ожидает оплаты', 'Оплачен', 'Отправлен', 'Доставлен', 'Отменён')
                     THEN 'invalid_status' END AS reason FROM r)
SELECT seq, order_id, CASE WHEN reason IS NULL THEN st END AS status, reason IS NULL AS valid, reason FROM v
"""


def clean_cart_commands(spark: SparkSession, base: str) -> DataFrame:
    """Range, size and presence checks on every cart command."""
    return q.clean_cart_commands(Shop(spark, base).cart_events)


def clean_browse_requests(spark: SparkSession, base: str) -> DataFrame:
    """Normalised filters, page arguments and path ids of every logged API request."""
    return q.clean_browse_requests(Shop(spark, base).api_requests)


def clean_product_feed(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The raw product feed split into cleaned rows and rejected rows, which are also written to a quarantine."""
    return _with_quarantine(q.clean_product_feed(Shop(spark, base).product_feed), "accepted", out, "clean_product_feed")


def classify_logins(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every login attempt labelled bot, locked, failed or ok by the lockout rule; the verdicts are written and read back."""
    s = Shop(spark, base)
    verdicts = logins.classify_logins(s.login_attempts, s.users)
    return write_outputs(out or new_run_dir(spark, "classify_logins"), {"verdicts": verdicts})["verdicts"]


CLASSIFY_LOGINS_SQL = f"""
WITH RECURSIVE
u AS (SELECT {canon_sql('phone')} AS phone, min(id) AS user_id FROM users GROUP BY 1),
a AS (SELECT DISTINCT ON (seq) * FROM login_attempts ORDER BY seq),
b AS (SELECT a.seq, a.ts_ms, a.bot_score, a.phone IS NOT NULL AND a.phone <> '' AS valid,
             CASE WHEN a.phone IS NOT NULL AND a.phone <> '' THEN {canon_sql('a.phone')} END AS cphone,
             a.bot_score IS NULL OR a.bot_score < 0.5 AS is_bot, a.password_ok
      FROM a),
b2 AS (SELECT b.*, u.user_id IS NOT NULL AND b.password_ok AS good FROM b LEFT JOIN u ON u.phone = b.cphone),
s AS (SELECT *, row_number() OVER (PARTITION BY cphone ORDER BY ts_ms, seq) AS rn FROM b2 WHERE valid AND NOT is_bot),
r AS (
  SELECT cphone, rn, seq, CASE WHEN good THEN 'ok' ELSE 'failed' END AS verdict,
         CASE WHEN good THEN 0 ELSE 1 END AS cnt, CASE WHEN good THEN 0 ELSE ts_ms END AS last
  FROM s WHERE rn = 1
  UNION ALL
  SELECT s.cphone, s.rn, s.seq,
         CASE WHEN (CASE WHEN r.cnt > 0 AND s.ts_ms - r.last > 900000 THEN 0 ELSE r.cnt END) >= 15 THEN 'locked'
              WHEN NOT s.good THEN 'failed' ELSE 'ok' END,
         CASE WHEN (CASE WHEN r.cnt > 0 AND s.ts_ms - r.last > 900000 THEN 0 ELSE r.cnt END) >= 15 THEN 15
              WHEN NOT s.good THEN (CASE WHEN r.cnt > 0 AND s.ts_ms - r.last > 900000 THEN 0 ELSE r.cnt END) + 1
              ELSE 0 END,
         CASE WHEN (CASE WHEN r.cnt > 0 AND s.ts_ms - r.last > 900000 THEN 0 ELSE r.cnt END) >= 15 THEN r.last
              WHEN NOT s.good THEN s.ts_ms ELSE 0 END
  FROM r JOIN s ON s.cphone = r.cphone AND s.rn = r.rn + 1)
SELECT b2.seq, b2.cphone AS phone,
       CASE WHEN NOT b2.valid THEN 'invalid' WHEN b2.is_bot THEN 'bot' ELSE r.verdict END AS verdict,
       COALESCE((CASE WHEN NOT b2.valid THEN 'invalid' WHEN b2.is_bot THEN 'bot' ELSE r.verdict END)
                IN ('locked', 'failed', 'ok') AND b2.bot_score < 0.7, false) AS flagged
FROM b2 LEFT JOIN r ON r.seq = b2.seq
"""


def lockout_summary_by_phone(spark: SparkSession, base: str) -> DataFrame:
    """Per canonical phone: verdict counts and the customer it reaches."""
    s = Shop(spark, base)
    return logins.lockout_summary_by_phone(s.login_attempts, s.users)


def _strip_sql(x: str) -> str:
    not_eol = r"[^\n\r\x{2028}\x{2029}]"
    x = f"regexp_replace({x}, '(?i)<script{not_eol}*?>{not_eol}*?</script>', '', 'g')"
    x = f"regexp_replace({x}, '(?i)javascript:', '', 'g')"
    return f"regexp_replace({x}, '(?i)on[A-Za-z0-9_]+{_BLANK}*=', '', 'g')"


def _clean_twice_sql(x: str) -> str:
    return _strip_sql(trim_sql(_strip_sql(trim_sql(x))))


_URL_OK = (
    "(x IS NOT NULL AND {len} BETWEEN 1 AND 2048 AND "
    r"regexp_matches({t}, '(?is)^https?://[^/?#\\\t\n\x{{0B}}\f\r\p{{Z}}\x{{FEFF}}]+([/?#\\].*)?$'))"
).format(len=utf16_len_sql(trim_sql("x")), t=trim_sql("x"))
_LEAD_DECIMAL = rf"'^{_BLANK}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'"
_LEAD_INT = rf"'^{_BLANK}*([+-]?[0-9]+)'"

#: Cleaned product feed rows with the first failing rule (one row per seq).
FEED_CHECKS_SQL = f"""
f AS (SELECT DISTINCT ON (seq) * FROM product_feed ORDER BY seq),
c AS (SELECT seq, ts, target_id,
             {_clean_twice_sql('brand')} AS brand, {_clean_twice_sql('model')} AS model,
             {_clean_twice_sql('category')} AS category, {_clean_twice_sql('color')} AS color,
             {_clean_twice_sql('memory')} AS memory, {_clean_twice_sql('description')} AS description,
             round(TRY_CAST(NULLIF(regexp_extract(COALESCE(price, ''), {_LEAD_DECIMAL}, 1), '') AS DECIMAL(38,18)), 2) AS p,
             TRY_CAST(NULLIF(regexp_extract(COALESCE(stock_quantity, ''), {_LEAD_INT}, 1), '') AS BIGINT) AS st,
             COALESCE(images, []) AS imgs,
             list_transform(list_filter(COALESCE(images, []), lambda x: COALESCE({_URL_OK}, false)),
                            lambda x: {trim_sql('x')}) AS urls
      FROM f),
v AS (SELECT *, CASE
        WHEN COALESCE(brand, '') = '' THEN 'brand_required'
        WHEN COALESCE(model, '') = '' THEN 'model_required'
        WHEN COALESCE(category, '') = '' THEN 'category_required'
        WHEN p IS NULL OR p <= 0 OR abs(p) >= 10000000000 THEN 'invalid_price'
        WHEN st IS NULL OR st < 0 OR st > 2147483647 THEN 'invalid_stock'
        WHEN len(imgs) > 20 THEN 'too_many_images'
        WHEN len(imgs) > 0 AND len(urls) = 0 THEN 'no_valid_images' END AS reason
      FROM c)"""

CLEAN_PRODUCT_FEED_SQL = f"""
WITH {FEED_CHECKS_SQL}
SELECT seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN brand END AS brand, CASE WHEN reason IS NULL THEN model END AS model,
       CASE WHEN reason IS NULL THEN category END AS category,
       CASE WHEN reason IS NULL THEN NULLIF(color, '') END AS color,
       CASE WHEN reason IS NULL THEN NULLIF(memory, '') END AS memory,
       CASE WHEN reason IS NULL THEN NULLIF(description, '') END AS description,
       CASE WHEN reason IS NULL THEN CAST(p AS DECIMAL(12,2)) END AS price,
       CASE WHEN reason IS NULL THEN CAST(st AS INTEGER) END AS stock_quantity,
       CASE WHEN reason IS NULL THEN urls END AS image_urls
FROM v
"""

REGISTER_SIGNUPS_SQL = f"""
WITH {_SIGNUP_CHECKS_SQL},
w AS (SELECT seq, ts, tname, reason, CASE WHEN phone_ok IS NOT NULL THEN {canon_sql('phone_ok')} END AS phone FROM v),
existing AS (SELECT DISTINCT {canon_sql('phone')} AS phone FROM users),
firsts AS (SELECT phone, min(seq) AS first_seq FROM w WHERE reason IS NULL AND phone NOT IN (SELECT phone FROM existing)
           GROUP BY phone)
SELECT w.seq, w.phone, w.tname AS name, false AS is_admin, w.ts AS created_at
FROM w JOIN firsts f ON f.phone = w.phone AND f.first_seq = w.seq
"""


LOCKOUT_SUMMARY_BY_PHONE_SQL = f"""
SELECT c.phone, u.user_id, count(*) AS attempts,
       count(*) FILTER (WHERE c.verdict = 'bot') AS bot, count(*) FILTER (WHERE c.verdict = 'locked') AS locked,
       count(*) FILTER (WHERE c.verdict = 'failed') AS failed, count(*) FILTER (WHERE c.verdict = 'ok') AS ok,
       count(*) FILTER (WHERE c.flagged) AS flagged, min(a.ts_ms) AS first_ts_ms, max(a.ts_ms) AS last_ts_ms
FROM ({CLASSIFY_LOGINS_SQL}) c
JOIN (SELECT DISTINCT seq, ts_ms FROM login_attempts) a ON a.seq = c.seq
LEFT JOIN (SELECT {canon_sql('phone')} AS phone, min(id) AS user_id FROM users GROUP BY 1) u ON u.phone = c.phone
WHERE c.verdict <> 'invalid'
GROUP BY c.phone, u.user_id
"""
