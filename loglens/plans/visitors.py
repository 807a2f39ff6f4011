"""Visitor jobs over a web-server log with user ids, and account records.

A web-log line is `ip - user_id [date] "GET endpoint HTTP/1.0" status size
"referrer" "agent"`. Fields are taken by splitting at every single space the
way a JVM `split(" ")` does: field 0 is the client IP and field 2 the user id,
a string ('-', 'guest' and numbers alike). Lines with fewer than three fields
have a NULL user id.

Counts per user are aggregated before any join, so a very active user (one
can make a tenth of all requests) reaches the join as a single row, and lists
of IPs or names are built from (key, value, count) triples rather than raw
rows.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import logfields as lf
from loglens.functions.text import contains_text, field
from loglens.operators.relational import (
    distinct_list_per_key,
    key_by,
    sorted_list_per_key,
    top_k,
)
from loglens.plans.access_log import parse_log
from loglens.session import fresh_path, use_log_clock
from loglens.sources.files import (
    read_table,
    scan_parquet,
    scan_positional,
    scan_text,
    scan_text_with_file,
    sink_parquet,
    sink_text,
)

WEB_TABLE = "web_lines"
ACCOUNTS_TABLE = "accounts"

# Zero-based positions of the named fields in a headerless account line.
ACCOUNT_POSITIONS = {"user_id": 0, "first_name": 3, "last_name": 4, "postal_code": 8}


def client_ip(value: str = "value"):
    return field(value, 0)


def user_id(value: str = "value"):
    return field(value, 2)


def pseudonym(value: Column, kind: str, secret: str) -> Column:
    """A stable stand-in for a name that cannot be found out by trying names without the secret.

    Equal values of one kind get equal pseudonyms. NULL, '' and '-' name nobody and stay. The hash is nested, so that
    it cannot be extended. The secret is part of the query plan: redact plans where event logs are shared.
    """
    inner = F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), value), 256)
    return F.when(value.isin("", "-"), value).otherwise(F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256))


# --- transforms ------------------------------------------------------------

def pseudonymised_log(lines: DataFrame, secret: str) -> DataFrame:
    """The web log without its raw lines, referrers and agents, with pseudonyms for addresses and users."""
    named = lines.select("line_id", "value", pseudonym(client_ip(), "address", secret).alias("address"),
                         pseudonym(user_id(), "visitor", secret).alias("visitor"))
    return parse_log(named, keep=("line_id", "address", "visitor")).select(
        "line_id", "address", "visitor", "datetime", "method", "endpoint", "status", "content_size")


def lines_containing(lines: DataFrame, text: str) -> DataFrame:
    """Lines holding `text` as a literal, case-sensitive substring anywhere."""
    return lines.where(contains_text("value", text))


def html_visitors(lines: DataFrame) -> DataFrame:
    """Line id, client IP and user id of every line that mentions an .html page."""
    return lines_containing(lines, ".html").select(
        "line_id", client_ip().alias("ip"), user_id().alias("user_id"))


def requests_per_user(lines: DataFrame) -> DataFrame:
    """Lines per user id (field 2 as written; NULL for lines with fewer fields)."""
    return lines.groupBy(user_id().alias("user_id")).agg(F.count(F.lit(1)).alias("requests"))


def requests_per_user_and_ip(lines: DataFrame) -> DataFrame:
    """Lines per user id and client IP as rows, which stay small however busy a user is."""
    return lines.groupBy(user_id().alias("user_id"), client_ip().alias("ip")).agg(F.count(F.lit(1)).alias("requests"))


def top_users(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k user ids with the most requests, ties by user id."""
    return top_k(requests_per_user(lines), [F.desc("requests"), F.asc_nulls_last("user_id")], k)


def ips_per_user(lines: DataFrame) -> DataFrame:
    """Per user, the IP of every request (duplicates kept), ascending.

    A list must fit into one row; `requests_per_user_and_ip` has no such limit.
    """
    pairs = lines.select(user_id().alias("user_id"), client_ip().alias("ip"))
    return sorted_list_per_key(pairs, ["user_id"], "ip", "ips")


def distinct_ips_per_user(lines: DataFrame) -> DataFrame:
    """Per user, the distinct IPs (ascending) and how many there are."""
    pairs = lines.select(user_id().alias("user_id"), client_ip().alias("ip"))
    return (distinct_list_per_key(pairs, ["user_id"], "ip", "ips")
            .withColumn("ip_count", F.size("ips")))


def user_daily_requests(lines: DataFrame) -> DataFrame:
    """Requests per user and log day; lines without a valid date are left out."""
    dated = lines.select(user_id().alias("user_id"),
                         F.to_date(lf.log_datetime("value")).alias("day"))
    return (dated.where(F.col("day").isNotNull())
            .groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("requests")))


def lines_per_file(tagged: DataFrame) -> DataFrame:
    """Lines each source file contributed."""
    return tagged.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def visits_with_names(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each web user's request count joined to every matching account row."""
    visits = requests_per_user(lines).withColumnRenamed("requests", "visits")
    return visits.join(accounts.select("user_id", "first_name", "last_name"), "user_id", "inner")


def accounts_keyed_by_postal_code(accounts: DataFrame) -> DataFrame:
    """Every account row keyed by its postal code, the row kept whole as a struct."""
    return key_by(accounts, "postal_code", "account")


def _last_first() -> Column:
    return F.concat(F.coalesce("last_name", F.lit("")), F.lit(","), F.coalesce("first_name", F.lit("")))


def names_per_postal_code(accounts: DataFrame) -> DataFrame:
    """Per postal code, 'last,first' of every account row (duplicates kept), ascending.

    A list must fit into one row; `name_counts_per_postal_code` has no such limit.
    """
    return sorted_list_per_key(accounts, ["postal_code"], _last_first(), "names")


def name_counts_per_postal_code(accounts: DataFrame) -> DataFrame:
    """Account rows per postal code and 'last,first' name, as rows."""
    return accounts.groupBy("postal_code", _last_first().alias("name")).agg(F.count(F.lit(1)).alias("accounts"))


def lowest_postal_codes(accounts: DataFrame, k: int = 5) -> DataFrame:
    """Names per postal code for the k lowest codes in string order.

    The k codes are chosen first (a top-k over distinct codes), so name lists
    are built for those k codes only.
    """
    codes = accounts.where(F.col("postal_code").isNotNull()).select("postal_code").distinct()
    lowest = top_k(codes, [F.asc("postal_code")], k)
    chosen = accounts.join(lowest, "postal_code", "left_semi")
    return names_per_postal_code(chosen).orderBy("postal_code")


def visits_by_postal_code(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account holders and their requests per postal code of their accounts."""
    requests = requests_per_user(lines).where(F.col("user_id").isNotNull())
    pairs = accounts.select("user_id", "postal_code").distinct()
    joined = requests.join(pairs, "user_id", "inner")
    return joined.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("users"), F.sum("requests").alias("visits"))


def visitors_without_account(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Web users matching no account. Account ids are de-duplicated map-side
    first, so repeated account rows never pile up on one join task."""
    requests = requests_per_user(lines).where(F.col("user_id").isNotNull())
    return (requests.join(accounts.select("user_id").distinct(), "user_id", "left_anti")
            .orderBy(F.desc("requests"), F.asc("user_id")))


def export_client_ips(lines: DataFrame, target: str) -> None:
    """Save the client IP of every line, one per text line, into a new folder."""
    sink_text(lines, F.coalesce(client_ip(), F.lit("")), target)


# --- jobs over a data folder -----------------------------------------------

def web_log_pseudonymised(spark: SparkSession, data_dir: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Store a copy of the web log that can be given away; without a secret, a new one is made and forgotten."""
    use_log_clock(spark)
    out = out or fresh_path(spark, "web-log-copy")
    sink_parquet(pseudonymised_log(read_table(spark, data_dir, WEB_TABLE), secret or secrets.token_hex(32)), out)
    return scan_parquet(spark, out)


def web_image_requests(spark: SparkSession, data_dir: str, text: str = ".jpg") -> DataFrame:
    return lines_containing(read_table(spark, data_dir, WEB_TABLE), text).select("line_id", "value")


def count_matching(spark: SparkSession, data_dir: str, text: str = ".jpg") -> DataFrame:
    lines = read_table(spark, data_dir, WEB_TABLE)
    return lines.agg(F.count_if(contains_text("value", text)).cast("bigint").alias("lines"))


def web_client_ips_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_path(spark, "client-ips")
    export_client_ips(read_table(spark, data_dir, WEB_TABLE), target)
    return scan_text(spark, target).select(F.col("value").alias("ip"))


def web_html_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return html_visitors(read_table(spark, data_dir, WEB_TABLE))


def web_requests_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_per_user(read_table(spark, data_dir, WEB_TABLE))


def web_user_ip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_per_user_and_ip(read_table(spark, data_dir, WEB_TABLE))


def web_top_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_users(read_table(spark, data_dir, WEB_TABLE), k)


def web_ips_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return ips_per_user(read_table(spark, data_dir, WEB_TABLE))


def web_user_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_ips_per_user(read_table(spark, data_dir, WEB_TABLE))


def web_user_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    use_log_clock(spark)
    return user_daily_requests(read_table(spark, data_dir, WEB_TABLE))


def web_lines_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines contributed by each file of a folder of day-named log files."""
    return lines_per_file(scan_text_with_file(spark, folder))


def account_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits_with_names(read_table(spark, data_dir, WEB_TABLE),
                             read_table(spark, data_dir, ACCOUNTS_TABLE))


def accounts_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts_keyed_by_postal_code(read_table(spark, data_dir, ACCOUNTS_TABLE))


def names_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return names_per_postal_code(read_table(spark, data_dir, ACCOUNTS_TABLE))


def postal_code_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_counts_per_postal_code(read_table(spark, data_dir, ACCOUNTS_TABLE))


def first_postal_codes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return lowest_postal_codes(read_table(spark, data_dir, ACCOUNTS_TABLE), k)


def accounts_scan_positional(spark: SparkSession, path: str) -> DataFrame:
    """Headerless comma-separated account lines with fields named by position."""
    return scan_positional(spark, path, ACCOUNT_POSITIONS, ",")


def web_visits_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits_by_postal_code(read_table(spark, data_dir, WEB_TABLE),
                                 read_table(spark, data_dir, ACCOUNTS_TABLE))


def web_visitors_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitors_without_account(read_table(spark, data_dir, WEB_TABLE),
                                    read_table(spark, data_dir, ACCOUNTS_TABLE))


# --- the same results stated in SQL (DuckDB dialect), over `web_lines` and `accounts` ---------------

_FIELDS = "string_split(rtrim(value, ' '), ' ')"

WEB_FIELDS_SQL = f"""
WITH web AS (
  SELECT line_id, file_name, value, {_FIELDS}[1] AS ip, {_FIELDS}[3] AS user_id FROM web_lines
)
"""

IMAGE_REQUESTS_SQL = "SELECT line_id, value FROM web_lines WHERE contains(value, '.jpg')"

COUNT_MATCHING_SQL = "SELECT CAST(count_if(contains(value, '.jpg')) AS BIGINT) AS lines FROM web_lines"

CLIENT_IPS_SQL = WEB_FIELDS_SQL + "SELECT coalesce(ip, '') AS ip FROM web"

HTML_VISITORS_SQL = WEB_FIELDS_SQL + """
SELECT line_id, ip, user_id FROM web WHERE contains(value, '.html')"""

REQUESTS_PER_USER_SQL = WEB_FIELDS_SQL + """
SELECT user_id, count(*) AS requests FROM web GROUP BY user_id"""

TOP_USERS_SQL = WEB_FIELDS_SQL + """
SELECT user_id, count(*) AS requests FROM web GROUP BY user_id
ORDER BY requests DESC, user_id ASC NULLS LAST LIMIT 10"""

IPS_PER_USER_SQL = WEB_FIELDS_SQL + """
SELECT user_id, list_sort(list(ip)) AS ips FROM web GROUP BY user_id"""

DISTINCT_IPS_PER_USER_SQL = WEB_FIELDS_SQL + """
SELECT user_id, list_sort(list_distinct(list(ip))) AS ips,
       CAST(len(list_distinct(list(ip))) AS INTEGER) AS ip_count
FROM web GROUP BY user_id"""

USER_DAILY_REQUESTS_SQL = WEB_FIELDS_SQL + """
, dated AS (
  SELECT user_id, CAST(try_strptime(regexp_extract(value,
           '(\\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\\d{4}:\\d{2}:\\d{2}:\\d{2})', 1),
           '%d/%b/%Y:%H:%M:%S') AS DATE) AS day
  FROM web)
SELECT user_id, day, count(*) AS requests FROM dated WHERE day IS NOT NULL GROUP BY user_id, day"""

LINES_PER_FILE_SQL = "SELECT file_name, count(*) AS lines FROM web_lines GROUP BY file_name"

ACCOUNT_VISITS_SQL = WEB_FIELDS_SQL + """
, visits AS (SELECT user_id, count(*) AS visits FROM web GROUP BY user_id)
SELECT v.user_id, v.visits, a.first_name, a.last_name FROM visits v JOIN accounts a ON v.user_id = a.user_id"""

ACCOUNTS_BY_POSTAL_CODE_SQL = """
SELECT postal_code, struct_pack(user_id, created, closed, first_name, last_name, address, city, state,
                                postal_code) AS account
FROM accounts"""

NAMES_BY_POSTAL_CODE_SQL = """
SELECT postal_code, list_sort(list(concat(coalesce(last_name, ''), ',', coalesce(first_name, '')))) AS names
FROM accounts GROUP BY postal_code"""

FIRST_POSTAL_CODES_SQL = """
SELECT postal_code, list_sort(list(concat(coalesce(last_name, ''), ',', coalesce(first_name, '')))) AS names
FROM accounts WHERE postal_code IS NOT NULL GROUP BY postal_code ORDER BY postal_code LIMIT 5"""

ACCOUNTS_POSITIONAL_SQL = """
WITH lines AS (
  SELECT string_split(concat_ws(',', coalesce(user_id, ''), coalesce(created, ''), coalesce(closed, ''),
           coalesce(first_name, ''), coalesce(last_name, ''), coalesce(address, ''), coalesce(city, ''),
           coalesce(state, ''), coalesce(postal_code, '')), ',') AS f
  FROM accounts)
SELECT nullif(f[1], '') AS user_id, nullif(f[4], '') AS first_name, nullif(f[5], '') AS last_name,
       nullif(f[9], '') AS postal_code
FROM lines"""

VISITS_BY_POSTAL_CODE_SQL = WEB_FIELDS_SQL + """
, requests AS (SELECT user_id, count(*) AS requests FROM web WHERE user_id IS NOT NULL GROUP BY user_id),
  pairs AS (SELECT DISTINCT user_id, postal_code FROM accounts)
SELECT p.postal_code, count(*) AS users, CAST(sum(r.requests) AS BIGINT) AS visits
FROM requests r JOIN pairs p ON r.user_id = p.user_id GROUP BY p.postal_code"""

VISITORS_WITHOUT_ACCOUNT_SQL = WEB_FIELDS_SQL + """
SELECT user_id, count(*) AS requests FROM web
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
GROUP BY user_id ORDER BY requests DESC, user_id"""

KBDOC_LINES_SQL = "SELECT file_name, value FROM web_lines WHERE contains(value, 'KBDOC')"

KBDOC_BATCH_COUNTS_SQL = """
SELECT file_name, CAST(count_if(contains(value, 'KBDOC')) AS BIGINT) AS lines FROM web_lines GROUP BY file_name"""

KBDOC_TEXT_SQL = "SELECT value FROM web_lines WHERE contains(value, 'KBDOC')"
