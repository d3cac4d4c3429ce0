"""Messenger jobs: typed staging, vault tables, busiest groups and the age mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import marts, messenger, quality, vault
from tessera.operators.marts import top_groups as rank_top_groups
from tessera.plans import defaults
from tessera.sources import sinks
from tessera.sources.tables import read_table


def people(spark: SparkSession, folder: str) -> DataFrame:
    """Typed people rows (unreadable values as NULL)."""
    return messenger.conform_people(read_table(spark, folder, "people"))[0]


def chat_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Typed chat-group rows (unreadable values as NULL)."""
    return messenger.conform_chat_groups(read_table(spark, folder, "chat_groups"))[0]


def chats(spark: SparkSession, folder: str) -> DataFrame:
    """Typed chat lines; the jobs using them count or deduplicate by message id."""
    return messenger.typed_chats(read_table(spark, folder, "chats"))


def _typed(spark: SparkSession, folder: str, table: str, conform, target: str | None) -> DataFrame:
    """Write typed rows, and raw those with an unreadable value, under ``target``; return the typed ones."""
    root = target or sinks.new_run_dir(spark, table)
    typed, unreadable = conform(read_table(spark, folder, table))
    sinks.overwrite(unreadable, f"{root}/quarantine/{table}")
    sinks.overwrite(typed, f"{root}/stg/{table}")
    return spark.read.parquet(f"{root}/stg/{table}")


def conform_people(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed people staging: columns matched by name and cast, in declared order."""
    return _typed(spark, folder, "people", messenger.conform_people, target)


def conform_chat_groups(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed chat-group staging: ids and creation times cast, names kept as given."""
    return _typed(spark, folder, "chat_groups", messenger.conform_chat_groups, target)


def conform_chats(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed chats staging: repeated lines collapsed, times cut to microseconds."""
    return _typed(spark, folder, "chats", messenger.conform_chats, target)


def hub_people(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS) -> DataFrame:
    """People hub: one hashed key per person id."""
    return vault.hub_people(people(spark, folder), load_ts)


def hub_groups(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS) -> DataFrame:
    """Group hub: hashed key, group id and creation time."""
    return vault.hub_groups(chat_groups(spark, folder), load_ts)


def hub_messages(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS) -> DataFrame:
    """Message hub: hashed key, message id and time, one row per message."""
    return vault.hub_messages(chats(spark, folder), load_ts)


def sat_person(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS) -> DataFrame:
    """Person satellite: descriptive attributes under the person key."""
    return vault.sat_person(people(spark, folder), load_ts)


def sat_group(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS) -> DataFrame:
    """Group satellite: title and a constant active status."""
    return vault.sat_group(chat_groups(spark, folder), load_ts)


def sat_message(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS) -> DataFrame:
    """Message satellite: text, unhashed sender and recipient, constant sent status."""
    return vault.sat_message(chats(spark, folder), load_ts)


def link_group_message(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS) -> DataFrame:
    """Link between each message and its group."""
    return vault.link_group_message(chats(spark, folder), load_ts)


def link_group_owner(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS) -> DataFrame:
    """Link between each group and its owner; its key is the owner alone."""
    return vault.link_group_owner(chat_groups(spark, folder), load_ts)


def link_person_message(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS) -> DataFrame:
    """Link between each message and its sender."""
    return vault.link_person_message(chats(spark, folder), load_ts)


def message_counts_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages and distinct senders per chat group."""
    return marts.message_counts_per_group(chats(spark, folder))


def top_groups(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k groups with most distinct messages, ranked, ties to the smaller group hash."""
    return rank_top_groups(chats(spark, folder), k)


def top_group_messages(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Distinct messages of the k busiest groups."""
    c = chats(spark, folder)
    return marts.top_group_messages(c, rank_top_groups(c, k))


def top_group_authors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Distinct senders of the k busiest groups' messages."""
    c = chats(spark, folder)
    return marts.top_group_authors(c, rank_top_groups(c, k))


def people_age_bands(spark: SparkSession, folder: str, as_of=defaults.AS_OF) -> DataFrame:
    """Age by calendar year as of a date, and its band, for every person."""
    return marts.people_age_bands(people(spark, folder), as_of)


def age_group_mart(spark: SparkSession, folder: str, as_of=defaults.AS_OF, k: int = 5, target: str | None = None) -> DataFrame:
    """Write the age profile of the busiest groups' authors whole to ``target`` and return it."""
    path = f"{target or sinks.new_run_dir(spark, 'age_groups')}/user_age_groups"
    sinks.overwrite(author_ages(spark, folder, as_of, k), path)
    return spark.read.parquet(path).orderBy("age_group")


def author_ages(spark: SparkSession, folder: str, as_of=defaults.AS_OF, k: int = 5) -> DataFrame:
    """Distinct authors of the ``k`` busiest groups per age band."""
    c = chats(spark, folder)
    authors = marts.top_group_authors(c, rank_top_groups(c, k))
    return marts.age_group_mart(authors, people(spark, folder), as_of)


def approx_distinct_authors_top_groups(spark: SparkSession, folder: str, k: int = 5, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct authors per top group; membership in the top is exact."""
    c = chats(spark, folder)
    top = rank_top_groups(c, k).select("msg_group_id")
    return (
        c.join(F.broadcast(top), "msg_group_id", "left_semi")
        .groupBy("msg_group_id")
        .agg(F.approx_count_distinct("msg_from", rsd).cast("double").alias("author_estimate"))
        .join(F.broadcast(top), "msg_group_id", "right")
        .select("msg_group_id", F.coalesce("author_estimate", F.lit(0.0)).alias("author_estimate"))
    )


def approx_group_message_counts(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Groups holding at least ``share`` of all group-message lines, with their line counts.

    Per-group counts are combined map-side, so each task keeps one counter per
    group it saw; the share threshold then needs only the grand total.
    """
    lines = read_table(spark, folder, "chats").where(F.col("msg_group_id").isNotNull())
    counts = lines.groupBy("msg_group_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= F.lit(share) * total).select(
        "msg_group_id", F.col("_n").cast("double").alias("message_estimate")
    )


def _vault_tables(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS) -> dict[str, DataFrame]:
    p, g, c = people(spark, folder), chat_groups(spark, folder), chats(spark, folder)
    return {
        "h_people": vault.hub_people(p, load_ts),
        "h_groups": vault.hub_groups(g, load_ts),
        "h_chats": vault.hub_messages(c, load_ts),
        "L_groups": vault.link_group_message(c, load_ts),
        "L_chat_owners": vault.link_group_owner(g, load_ts),
        "L_person_chat": vault.link_person_message(c, load_ts),
    }


# Foreign keys of the vault: link table, key column, referenced hub.
VAULT_FOREIGN_KEYS = [
    ("L_groups", "hk_group_id", "h_groups"),
    ("L_groups", "hk_msg_id", "h_chats"),
    ("L_chat_owners", "hk_person_id", "h_people"),
    ("L_chat_owners", "hk_group_id", "h_groups"),
    ("L_person_chat", "hk_person_id", "h_people"),
    ("L_person_chat", "hk_msg_id", "h_chats"),
]


def check_vault_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Link keys with no row in their hub."""
    t = _vault_tables(spark, folder)
    out = None
    for link_table, column, hub_table in VAULT_FOREIGN_KEYS:
        rows = quality.foreign_key_violations(t[link_table], link_table, column, t[hub_table], column)
        out = rows if out is None else out.unionByName(rows)
    return out


def check_fits_type(spark: SparkSession, folder: str) -> DataFrame:
    """Values longer than the declared widths of the messenger staging tables."""
    keys = {"people": "id", "chat_groups": "id", "chats": "msg_id"}
    out = None
    for table, widths in messenger.COLUMN_WIDTHS.items():
        rows = quality.width_violations(read_table(spark, folder, table), table, keys[table], widths)
        out = rows if out is None else out.unionByName(rows)
    return out


def link_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Group-message link keys that collide when hashed without a separator."""
    return quality.joined_key_collisions(chats(spark, folder), "msg_id", "msg_group_id")


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the input tables (registered as views under their names)
# stating what the jobs above return with their default parameters.

_TS9 = "\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?"
_DATE = "\\d{4}-\\d{2}-\\d{2}"
_DATE_OR_TS = "\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?"

CONFORM_CHATS_SQL = f"""
    SELECT DISTINCT msg_id::BIGINT AS msg_id,
      CASE WHEN regexp_full_match(msg_time, '{_TS9}') THEN try_cast(substr(msg_time, 1, 26) AS TIMESTAMP) END AS msg_time,
      msg_from::BIGINT AS msg_from, msg_to::BIGINT AS msg_to, text_message, msg_group_id::BIGINT AS msg_group_id
    FROM chats"""

CONFORM_PEOPLE_SQL = f"""
    SELECT id::BIGINT AS id, name,
      CASE WHEN regexp_full_match(registration_date, '{_DATE_OR_TS}') THEN try_cast(registration_date AS TIMESTAMP) END AS registration_date,
      country,
      CASE WHEN regexp_full_match(date_of_birthday, '{_DATE}') THEN try_cast(date_of_birthday AS DATE) END AS date_of_birthday,
      phone, e_mail
    FROM people"""

CONFORM_CHAT_GROUPS_SQL = f"""
    SELECT id::BIGINT AS id, owner_id::BIGINT AS owner_id, group_name,
      CASE WHEN regexp_full_match(created_date, '{_DATE_OR_TS}') THEN try_cast(created_date AS TIMESTAMP) END AS created_date
    FROM chat_groups"""

_LOAD = "TIMESTAMP '2025-01-01 00:00:00'"
_AUDIT = f"'source_system' AS source, {_LOAD} AS load_date"


def _h(expr: str) -> str:
    return f"sha256(coalesce(({expr})::VARCHAR, 'None'))"


def _ts_text(expr: str) -> str:
    return (
        f"coalesce(CASE WHEN strftime({expr}, '%f') = '000000' THEN strftime({expr}, '%Y-%m-%d %H:%M:%S') "
        f"ELSE strftime({expr}, '%Y-%m-%d %H:%M:%S.%f') END, 'None')"
    )


HUB_PEOPLE_SQL = f"SELECT DISTINCT {_h('id')} AS hk_person_id, id AS person_id, {_AUDIT} FROM ({CONFORM_PEOPLE_SQL})"
HUB_GROUPS_SQL = f"SELECT {_h('id')} AS hk_group_id, id AS group_id, created_date, {_AUDIT} FROM ({CONFORM_CHAT_GROUPS_SQL})"
HUB_MESSAGES_SQL = f"SELECT {_h('msg_id')} AS hk_msg_id, msg_id, msg_time, {_AUDIT} FROM ({CONFORM_CHATS_SQL})"
SAT_PERSON_SQL = f"""
    SELECT {_h('id')} AS hk_person_id, name, date_of_birthday, country, phone, e_mail AS email, {_AUDIT}
    FROM ({CONFORM_PEOPLE_SQL})"""
SAT_GROUP_SQL = f"SELECT {_h('id')} AS hk_group_id, group_name AS title, 'active' AS status, {_AUDIT} FROM ({CONFORM_CHAT_GROUPS_SQL})"
SAT_MESSAGE_SQL = f"""
    SELECT {_h('msg_id')} AS hk_msg_id, text_message AS text_msg, msg_from, msg_to, 'sent' AS status, {_AUDIT}
    FROM ({CONFORM_CHATS_SQL})"""
LINK_GROUP_MESSAGE_SQL = f"""
    SELECT sha256(msg_id::VARCHAR || msg_group_id::VARCHAR) AS hk_L_group_id, {_h('msg_group_id')} AS hk_group_id,
      {_h('msg_id')} AS hk_msg_id, {_AUDIT}
    FROM (SELECT DISTINCT msg_id, msg_group_id FROM ({CONFORM_CHATS_SQL}) WHERE msg_group_id IS NOT NULL)"""
LINK_GROUP_OWNER_SQL = f"""
    SELECT {_h('owner_id')} AS hk_L_owner_id, {_h('owner_id')} AS hk_person_id, {_h('id')} AS hk_group_id, {_AUDIT}
    FROM ({CONFORM_CHAT_GROUPS_SQL}) WHERE owner_id IS NOT NULL"""
LINK_PERSON_MESSAGE_SQL = f"""
    SELECT sha256(msg_id::VARCHAR || {_ts_text('msg_time')}) AS hk_L_person_chat, {_h('msg_from')} AS hk_person_id,
      {_h('msg_id')} AS hk_msg_id, {_AUDIT}
    FROM ({CONFORM_CHATS_SQL}) WHERE msg_from IS NOT NULL"""

MESSAGE_COUNTS_PER_GROUP_SQL = """
    SELECT msg_group_id, count(DISTINCT msg_id) AS message_count, count(DISTINCT msg_from) AS sender_count
    FROM chats WHERE msg_group_id IS NOT NULL GROUP BY msg_group_id"""

TOP_GROUPS_SQL = """
    SELECT msg_group_id, hk_group_id, message_count,
      row_number() OVER (ORDER BY message_count DESC, hk_group_id)::INTEGER AS rank
    FROM (SELECT msg_group_id, sha256(msg_group_id::VARCHAR) AS hk_group_id, count(DISTINCT msg_id) AS message_count
          FROM chats WHERE msg_group_id IS NOT NULL GROUP BY msg_group_id)
    ORDER BY message_count DESC, hk_group_id LIMIT 5"""

TOP_GROUP_MESSAGES_SQL = f"""
    SELECT DISTINCT msg_id, msg_group_id FROM chats
    WHERE msg_group_id IN (SELECT msg_group_id FROM ({TOP_GROUPS_SQL}))"""

TOP_GROUP_AUTHORS_SQL = f"""
    SELECT DISTINCT msg_from AS person_id FROM chats
    WHERE msg_from IS NOT NULL AND msg_group_id IN (SELECT msg_group_id FROM ({TOP_GROUPS_SQL}))"""

_BAND = """CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 25 THEN '18-25'
                WHEN age BETWEEN 26 AND 35 THEN '26-35' WHEN age BETWEEN 36 AND 45 THEN '36-45'
                WHEN age BETWEEN 46 AND 60 THEN '46-60' ELSE '61+' END"""

PEOPLE_AGE_BANDS_SQL = f"""
    SELECT id AS person_id, age, {_BAND} AS age_group
    FROM (SELECT id, (2025 - year(date_of_birthday))::INTEGER AS age FROM ({CONFORM_PEOPLE_SQL}))"""

AGE_GROUP_MART_SQL = f"""
    SELECT b.age_group, count(DISTINCT a.person_id) AS user_count
    FROM ({TOP_GROUP_AUTHORS_SQL}) a JOIN ({PEOPLE_AGE_BANDS_SQL}) b ON a.person_id = b.person_id
    GROUP BY b.age_group ORDER BY b.age_group"""

CHECK_FITS_TYPE_SQL = " UNION ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {key}::VARCHAR AS key_value,
               length({column})::INTEGER AS length FROM {table} WHERE length({column}) > {width}"""
    for table, key, column, width in (
        ("people", "id", "name", 255), ("people", "id", "country", 255), ("people", "id", "e_mail", 255),
        ("people", "id", "phone", 20), ("chat_groups", "id", "group_name", 255), ("chats", "msg_id", "text_message", 255),
    )
)

LINK_KEY_COLLISIONS_SQL = """
    SELECT msg_id::VARCHAR || msg_group_id::VARCHAR AS joined_text, count(*) AS pair_count
    FROM (SELECT DISTINCT msg_id, msg_group_id FROM chats WHERE msg_group_id IS NOT NULL AND msg_id IS NOT NULL)
    GROUP BY 1 HAVING count(*) > 1"""

CHECK_VAULT_FOREIGN_KEYS_SQL = f"""
    WITH lg AS ({LINK_GROUP_MESSAGE_SQL}), lo AS ({LINK_GROUP_OWNER_SQL}), lp AS ({LINK_PERSON_MESSAGE_SQL}),
    hp AS ({HUB_PEOPLE_SQL}), hg AS ({HUB_GROUPS_SQL}), hm AS ({HUB_MESSAGES_SQL})
    SELECT DISTINCT 'L_groups' AS link_table, 'hk_group_id' AS key_column, hk_group_id AS hash FROM lg WHERE hk_group_id NOT IN (SELECT hk_group_id FROM hg)
    UNION SELECT DISTINCT 'L_groups', 'hk_msg_id', hk_msg_id FROM lg WHERE hk_msg_id NOT IN (SELECT hk_msg_id FROM hm)
    UNION SELECT DISTINCT 'L_chat_owners', 'hk_person_id', hk_person_id FROM lo WHERE hk_person_id NOT IN (SELECT hk_person_id FROM hp)
    UNION SELECT DISTINCT 'L_chat_owners', 'hk_group_id', hk_group_id FROM lo WHERE hk_group_id NOT IN (SELECT hk_group_id FROM hg)
    UNION SELECT DISTINCT 'L_person_chat', 'hk_person_id', hk_person_id FROM lp WHERE hk_person_id NOT IN (SELECT hk_person_id FROM hp)
    UNION SELECT DISTINCT 'L_person_chat', 'hk_msg_id', hk_msg_id FROM lp WHERE hk_msg_id NOT IN (SELECT hk_msg_id FROM hm)"""
