"""Contact and account wrangling jobs: filters, the contact-to-account join and the
reports built on it, duplicate handling, regions, sampling and the cleaned export.

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame. The reports
that sit on the contact-to-account join aggregate contacts per account name
*before* joining, so the shuffle carries one row per account and region (or
rating) instead of one per contact, and the hot account that holds a large share
of all contacts is collapsed map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import region_of, whole_word_pattern
from tidemark.operators.dedup import dedup_any, distinct_rows, duplicate_keys, flag_duplicates
from tidemark.operators.joins import anti_join, left_join_suffixed
from tidemark.operators.reshape import append_rows, exclude_equal, rename_columns, replace_values, share_matrix
from tidemark.operators.sampling import sample_n
from tidemark.session import new_run_dir
from tidemark.sources.sinks import write_csv, write_parquet
from tidemark.sources.tables import read_table

CONTACT_COLUMNS = ["FirstName", "LastName", "Email", "Phone", "MobilePhone", "AccountName",
                   "Title", "MailingCity", "MailingState", "LeadSource"]
ACCOUNT_COLUMNS = ["AccountName", "Industry", "Type", "Rating", "BillingCity", "BillingState",
                   "Website", "Phone"]
# The three rating values the wide reports have columns for.
RATINGS = ["Cold", "Hot", "Warm"]
# Words that mark a senior title.
SENIOR_TITLE_WORDS = ["VP", "Vice President", "Director", "Head"]

_J1_SQL = """
SELECT c.FirstName, c.LastName, c.Email, c.Phone AS Phone_x, c.MobilePhone, c.AccountName, c.Title,
       c.MailingCity, c.MailingState, c.LeadSource, a.Industry, a.Type, a.Rating, a.BillingCity,
       a.BillingState, a.Website, a.Phone AS Phone_y
FROM contacts c LEFT JOIN accounts a ON c.AccountName IS NOT DISTINCT FROM a.AccountName
"""
_REGION_SQL = ("CASE WHEN MailingState IN ('CA','WA','OR') THEN 'West' "
               "WHEN MailingState IN ('NY','MA','NJ') THEN 'Northeast' "
               "WHEN MailingState IN ('TX','FL') THEN 'South' ELSE 'Other' END")


# ---------------------------------------------------------------- operators

def accounts_of_type(accounts: DataFrame, account_type: str) -> DataFrame:
    """Account rows whose Type equals ``account_type`` exactly (null excluded)."""
    return accounts.where(F.col("Type") == F.lit(account_type))


def contacts_with_accounts_frame(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Contacts left-joined to accounts on AccountName; shared Phone becomes
    Phone_x (contact) and Phone_y (account)."""
    return left_join_suffixed(contacts, accounts, ["AccountName"])


def hot_leads_frame(contacts: DataFrame, accounts: DataFrame, rating: str = "Hot",
                    industries: Sequence[str] = ("Technology", "Finance"),
                    states: Sequence[str] = ("CA", "NY")) -> DataFrame:
    """Contacts in ``states`` of accounts with ``rating`` in ``industries``.
    Both sides are filtered before the join, so only qualifying rows shuffle."""
    acc = accounts.where((F.col("Rating") == rating) & F.col("Industry").isin(list(industries))) \
        .select(F.col("AccountName").alias("__an"), "Industry", "Rating")
    con = contacts.where(F.col("MailingState").isin(list(states)))
    joined = con.join(acc, con["AccountName"].eqNullSafe(acc["__an"]), "inner")
    return joined.select(*[con[c] for c in contacts.columns], "Industry", "Rating")


def senior_contacts_frame(contacts: DataFrame, words: Sequence[str] = SENIOR_TITLE_WORDS) -> DataFrame:
    """Contacts whose Title holds any of ``words`` as a whole word, ignoring case."""
    return contacts.where(F.coalesce(F.col("Title").rlike(whole_word_pattern(words)), F.lit(False)))


def with_region(contacts: DataFrame, state_col: str = "MailingState", out_col: str = "Region") -> DataFrame:
    return contacts.withColumn(out_col, region_of(state_col))


def industry_rating_counts(contacts: DataFrame, accounts: DataFrame,
                           ratings: Sequence[str] = RATINGS) -> DataFrame:
    """Contacts with a first name counted by their account's Industry and Rating,
    wide and zero-filled; rows with null Industry or Rating are dropped."""
    per_account = contacts.groupBy("AccountName").agg(F.count("FirstName").alias("fn"))
    acc = accounts.where(F.col("Industry").isNotNull() & F.col("Rating").isNotNull()) \
        .select(F.col("AccountName").alias("__an"), "Industry", "Rating")
    joined = per_account.join(acc, per_account["AccountName"].eqNullSafe(acc["__an"]), "inner")
    wide = joined.groupBy("Industry").pivot("Rating", list(ratings)).agg(F.sum("fn"))
    return wide.na.fill(0, subset=list(ratings)).select(
        "Industry", *[F.col(r).cast("long").alias(r) for r in ratings])


def account_contact_summary_frame(contacts: DataFrame, accounts: DataFrame,
                                  unknown: str = "Unknown") -> DataFrame:
    """Per account name of the contact-to-account join: contacts with an email
    (times the matching account rows, as the join produces them) and the most
    frequent account rating (ties: smallest value; ``unknown`` when none)."""
    per_name = contacts.where(F.col("AccountName").isNotNull()).groupBy("AccountName") \
        .agg(F.count("Email").alias("ne"))
    rating_counts = accounts.groupBy("AccountName", "Rating").agg(F.count(F.lit(1)).alias("rc"))
    rank = F.when(F.col("Rating").isNotNull(), F.struct((-F.col("rc")).alias("neg"), F.col("Rating").alias("r")))
    per_account = rating_counts.groupBy("AccountName").agg(
        F.sum("rc").alias("na"), F.min_by("Rating", rank).alias("top"))
    joined = per_name.join(per_account, "AccountName", "left")
    return joined.select(
        "AccountName",
        (F.col("ne") * F.coalesce(F.col("na"), F.lit(1))).cast("long").alias("contact_count"),
        F.coalesce(F.col("top"), F.lit(unknown)).alias("top_rating"))


def region_rating_shares_frame(contacts: DataFrame, accounts: DataFrame,
                               ratings: Sequence[str] = RATINGS) -> DataFrame:
    """Share of each account rating among the joined rows of each contact region;
    null ratings are not counted, other spellings count in the denominator only."""
    per_region = with_region(contacts).groupBy("AccountName", "Region").agg(F.count(F.lit(1)).alias("cc"))
    per_rating = accounts.where(F.col("Rating").isNotNull()).groupBy("AccountName", "Rating") \
        .agg(F.count(F.lit(1)).alias("rc")).withColumnRenamed("AccountName", "__an")
    joined = per_region.join(per_rating, per_region["AccountName"].eqNullSafe(per_rating["__an"]), "inner")
    counts = joined.select("Region", "Rating", (F.col("cc") * F.col("rc")).alias("n"))
    return share_matrix(counts, "Region", "Rating", "n", ratings)


def cleanup_contacts(contacts: DataFrame, blocked_email: str,
                     lead_source_map: Mapping[str, str] | None = None,
                     new_contacts: DataFrame | None = None,
                     renames: Mapping[str, str] | None = None) -> DataFrame:
    """Standardize lead sources, rename the phone column, append new contacts and
    drop rows with the blocked email (null emails stay). No deduplication."""
    lead_source_map = {"Trade Show": "Event"} if lead_source_map is None else lead_source_map
    renames = {"Phone": "ContactPhone"} if renames is None else renames
    out = rename_columns(replace_values(contacts, "LeadSource", lead_source_map), renames)
    if new_contacts is not None:
        out = append_rows(out, rename_columns(new_contacts, renames))
    return exclude_equal(out, "Email", blocked_email)


# ---------------------------------------------------------------- jobs

def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contacts").select(CONTACT_COLUMNS)


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accounts").select(ACCOUNT_COLUMNS)


def vendor_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose type is Vendor."""
    return accounts_of_type(_accounts(spark, tables_dir), "Vendor")


VENDOR_ACCOUNTS_SQL = "SELECT * FROM accounts WHERE Type = 'Vendor'"


def hot_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts of hot-rated Technology or Finance accounts living in CA or NY."""
    return hot_leads_frame(_contacts(spark, tables_dir), _accounts(spark, tables_dir))


HOT_LEADS_SQL = """
SELECT c.*, a.Industry, a.Rating
FROM contacts c JOIN accounts a ON c.AccountName IS NOT DISTINCT FROM a.AccountName
WHERE a.Rating = 'Hot' AND a.Industry IN ('Technology', 'Finance') AND c.MailingState IN ('CA', 'NY')
"""


def senior_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts whose title names VP, Vice President, Director or Head as a word."""
    return senior_contacts_frame(_contacts(spark, tables_dir))


SENIOR_CONTACTS_SQL = r"""
SELECT * FROM contacts
WHERE regexp_matches(Title, '(?i)(^|[^\p{L}\p{N}])(vp|vice president|director|head)($|[^\p{L}\p{N}])')
"""


def contact_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact's sales region from its mailing state."""
    return with_region(_contacts(spark, tables_dir)).select("Email", "AccountName", "MailingState", "Region")


CONTACT_REGIONS_SQL = f"SELECT Email, AccountName, MailingState, {_REGION_SQL} AS Region FROM contacts"


def contacts_with_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts with their account attributes; contacts without an account kept."""
    return contacts_with_accounts_frame(_contacts(spark, tables_dir), _accounts(spark, tables_dir))


CONTACTS_WITH_ACCOUNTS_SQL = _J1_SQL


def contacts_without_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts whose account name matches no account."""
    return anti_join(_contacts(spark, tables_dir), _accounts(spark, tables_dir), ["AccountName"])


CONTACTS_WITHOUT_ACCOUNT_SQL = """
SELECT c.* FROM contacts c
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.AccountName IS NOT DISTINCT FROM c.AccountName)
"""


def contacts_by_industry_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts counted by account industry and rating, zero-filled wide table."""
    return industry_rating_counts(_contacts(spark, tables_dir), _accounts(spark, tables_dir))


CONTACTS_BY_INDUSTRY_RATING_SQL = f"""
WITH j AS ({_J1_SQL})
SELECT Industry,
       count(FirstName) FILTER (WHERE Rating = 'Cold') AS Cold,
       count(FirstName) FILTER (WHERE Rating = 'Hot') AS Hot,
       count(FirstName) FILTER (WHERE Rating = 'Warm') AS Warm
FROM j WHERE Industry IS NOT NULL AND Rating IS NOT NULL GROUP BY Industry
"""


def account_contact_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account name: contacts with an email and the most frequent rating."""
    return account_contact_summary_frame(_contacts(spark, tables_dir), _accounts(spark, tables_dir))


ACCOUNT_CONTACT_SUMMARY_SQL = f"""
WITH j AS ({_J1_SQL}),
g AS (SELECT AccountName, count(Email) AS contact_count FROM j WHERE AccountName IS NOT NULL GROUP BY 1),
r AS (SELECT AccountName, Rating, count(*) AS n FROM j
      WHERE AccountName IS NOT NULL AND Rating IS NOT NULL GROUP BY 1, 2),
t AS (SELECT AccountName, Rating FROM (
        SELECT *, row_number() OVER (PARTITION BY AccountName ORDER BY n DESC, Rating ASC) AS rn FROM r)
      WHERE rn = 1)
SELECT g.AccountName, g.contact_count, coalesce(t.Rating, 'Unknown') AS top_rating
FROM g LEFT JOIN t ON g.AccountName = t.AccountName
"""


def region_rating_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each rating within each contact region, zero-filled wide table."""
    return region_rating_shares_frame(_contacts(spark, tables_dir), _accounts(spark, tables_dir))


REGION_RATING_SHARES_SQL = f"""
WITH j AS (SELECT *, {_REGION_SQL.replace('MailingState', 'j0.MailingState')} AS Region FROM ({_J1_SQL}) j0)
SELECT Region,
       count(*) FILTER (WHERE Rating = 'Cold') / count(*)::DOUBLE AS Cold,
       count(*) FILTER (WHERE Rating = 'Hot') / count(*)::DOUBLE AS Hot,
       count(*) FILTER (WHERE Rating = 'Warm') / count(*)::DOUBLE AS Warm
FROM j WHERE Rating IS NOT NULL GROUP BY Region
"""


def account_region_rating_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each rating among the rated accounts of each billing region, zero-filled wide table."""
    rated = _accounts(spark, tables_dir).where(F.col("Rating").isNotNull())
    counts = rated.select(region_of("BillingState").alias("Region"), "Rating").groupBy("Region", "Rating").agg(F.count(F.lit(1)).alias("n"))
    return share_matrix(counts, "Region", "Rating", "n", RATINGS)


ACCOUNT_REGION_RATING_SHARES_SQL = f"""
SELECT {_REGION_SQL.replace('MailingState', 'BillingState')} AS Region,
       count(*) FILTER (WHERE Rating = 'Cold') / count(*)::DOUBLE AS Cold,
       count(*) FILTER (WHERE Rating = 'Hot') / count(*)::DOUBLE AS Hot,
       count(*) FILTER (WHERE Rating = 'Warm') / count(*)::DOUBLE AS Warm
FROM accounts WHERE Rating IS NOT NULL GROUP BY 1
"""


def distinct_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts with exactly repeated rows removed."""
    return distinct_rows(_contacts(spark, tables_dir))


DISTINCT_CONTACTS_SQL = "SELECT DISTINCT * FROM contacts"


def duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email values held by more than one contact row, with the row count."""
    return duplicate_keys(_contacts(spark, tables_dir).select("Email"), ["Email"])


DUPLICATE_EMAILS_SQL = "SELECT Email, count(*) AS n FROM contacts GROUP BY Email HAVING count(*) > 1"


def flag_duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact row whose email occurs on another row too."""
    return flag_duplicates(_contacts(spark, tables_dir), ["Email"])


FLAG_DUPLICATE_EMAILS_SQL = """
SELECT c.* FROM contacts c
JOIN (SELECT Email FROM contacts GROUP BY Email HAVING count(*) > 1) d ON c.Email IS NOT DISTINCT FROM d.Email
"""


def contacts_dedup_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One contact per email address (null emails form one group)."""
    return dedup_any(_contacts(spark, tables_dir), ["Email"])


def contact_sample(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 20250101) -> DataFrame:
    """Exactly ``n`` contacts drawn at random, reproducibly for ``seed``.

    A row is known by its content and its place in its file, which tells repeated rows
    apart, so a copy of the table in another folder gives the same sample."""
    place = F.col("_metadata.row_index").alias("row_index")
    contacts = read_table(spark, tables_dir, "contacts").select(*CONTACT_COLUMNS, place)
    return sample_n(contacts, n, seed, [*CONTACT_COLUMNS, "row_index"]).select(CONTACT_COLUMNS)


BLOCKED_EMAIL = "blocked@error.invalid"


def contact_cleanup(spark: SparkSession, tables_dir: str, blocked_email: str = BLOCKED_EMAIL,
                    new_contacts: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Clean the contacts and export them as headed CSV.

    Writes ``contacts_export/`` (headed CSV, empty text bare, spaces kept) and
    ``report/`` (the count of distinct non-null emails) under ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "contact_cleanup")
    cleaned = cleanup_contacts(_contacts(spark, tables_dir), blocked_email, new_contacts=new_contacts)
    write_csv(cleaned, f"{out_dir}/contacts_export")
    report = cleaned.agg(F.count_distinct("Email").alias("distinct_emails"), F.count(F.lit(1)).alias("rows"))
    write_parquet(report, f"{out_dir}/report")
    return cleaned


CONTACT_CLEANUP_SQL = """
SELECT FirstName, LastName, Email, Phone AS ContactPhone, MobilePhone, AccountName, Title, MailingCity,
       MailingState, CASE WHEN LeadSource = 'Trade Show' THEN 'Event' ELSE LeadSource END AS LeadSource
FROM contacts WHERE Email IS DISTINCT FROM 'blocked@error.invalid'
"""
