"""Reference SQL (DuckDB dialect) for the standard runs.

Each ``*_SQL`` constant states in plain SQL what the run of the same name
returns, over the raw tables registered as views under their own names.
The tests compare every run with its statement. The statements follow the
business rules directly (separate aggregates and outer joins, ranks over
whole groups), not the Spark plans, so they check the plans independently.
"""

from __future__ import annotations

# ---------------------------------------------------------------- facts

PLAY_CHECKS_CTE = r"""
play_lines AS (
  SELECT log_path, line_no, string_split(value, chr(9)) AS f,
         CAST(try_strptime(regexp_extract(log_path, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1),
                           '%Y/%m/%d') AS DATE) AS folder_day
  FROM play_log_lines),
play_parsed AS (
  SELECT *, len(f) AS n_fields,
         try_strptime(substr(f[1], 1, 4) || '-' || substr(f[1], 5, 2) || '-' || substr(f[1], 7, 2)
                      || ' ' || substr(f[1], 9, 2) || ':' || substr(f[1], 11, 2),
                      '%Y-%m-%d %H:%M') AS ts,
         coalesce(regexp_matches(f[1], '^[0-9]{12}'), false) AS digits_ok,
         f[2] AS ip,
         CASE WHEN len(f) >= 8 THEN replace(f[8], '''', '"') END AS pj
  FROM play_lines),
play_json AS (
  SELECT *, CASE WHEN pj IS NOT NULL AND json_valid(pj) THEN CAST(pj AS JSON) END AS j
  FROM play_parsed),
play_items AS (
  SELECT *,
         CASE WHEN json_type(j) = 'OBJECT' THEN [j]
              WHEN json_type(j) = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(CAST(json_extract(j, '$[*]') AS JSON[]),
                                                             lambda x: json_type(x) = 'OBJECT')), true)
              THEN CAST(json_extract(j, '$[*]') AS JSON[]) END AS items
  FROM play_json),
play_elems AS (
  SELECT *, items[1] AS first_el,
         list_filter(items, lambda x: json_extract_string(x, '$.act') = 'aplay')[1] AS matched
  FROM play_items),
play_fields AS (
  SELECT log_path, line_no, folder_day, n_fields, digits_ok AND ts IS NOT NULL AS time_ok,
         CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
         CAST(minute(ts) AS INTEGER) AS minute, ip, items, matched,
         json_extract_string(first_el, '$.aver') AS aver,
         coalesce(json_extract_string(first_el, '$.lid'),
                  json_extract_string(first_el, '$.sourceid'), '') AS sourceId,
         coalesce(json_extract_string(first_el, '$.did'), '') AS did,
         coalesce(json_extract_string(first_el, '$.uuid'), '') AS uuid,
         json_extract_string(matched, '$.act') AS act,
         TRY_CAST(json_extract_string(matched, '$.idx') AS INTEGER) AS idx
  FROM play_elems),
play_checked AS (
  SELECT log_path, line_no, folder_day, date,
         CASE string_split(aver, '-')[2] WHEN 'aphone' THEN '9' WHEN 'iphone' THEN '12'
              WHEN 'ipad' THEN '11' END AS bid,
         hour, minute, '' AS activityId, sourceId, did, uuid, act, ip, aver, idx,
         CASE WHEN n_fields <> 8 THEN 'fields'
              WHEN NOT time_ok THEN 'time'
              WHEN items IS NULL THEN 'payload'
              WHEN matched IS NULL THEN 'no_play'
              WHEN coalesce(len(string_split(aver, '-')) < 3, true) THEN 'aver'
              WHEN NOT coalesce(date = folder_day, false) THEN 'late' END AS pre_reason
  FROM play_fields),
play_all AS (
  SELECT *, coalesce(pre_reason,
           CASE WHEN length(bid) > 5 OR length(activityId) > 11 OR length(sourceId) > 11
                  OR length(did) > 50 OR length(uuid) > 50 OR length(act) > 20
                  OR length(ip) > 30 OR length(aver) > 50 THEN 'length' END) AS reason
  FROM play_checked WHERE pre_reason IS NULL OR pre_reason <> 'no_play'),
plays AS (
  SELECT date, bid, hour, minute, activityId, sourceId, did, uuid, act, ip, aver, idx
  FROM play_all WHERE reason IS NULL)"""

COMMENT_CHECKS_CTE = r"""
comment_base AS (
  SELECT DATE '1970-01-01' + CAST(floor(create_time / 86400) AS INTEGER) AS date,
         CAST(floor((((create_time % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS hour,
         CAST(floor((((create_time % 3600) + 3600) % 3600) / 60) AS INTEGER) AS minute,
         CASE device WHEN 'pcweb' THEN '2' WHEN 'phone' THEN '13' WHEN 'pcclient' THEN '8'
                     WHEN 'live-app' THEN '14' WHEN 'tv_live' THEN '14' ELSE '' END AS bid,
         video_id, uuid, barrage_content, ip
  FROM comment_audit),
channel_pairs AS (SELECT DISTINCT activityId, channelId FROM live_channels),
comment_tagged AS (
  SELECT c.date, c.bid, c.hour, c.minute, coalesce(p.activityId, '-1') AS activityId,
         coalesce(c.video_id, '-1') AS channelId, c.uuid, c.barrage_content AS barrage,
         coalesce(c.ip, '-1') AS ip
  FROM comment_base c LEFT JOIN channel_pairs p ON c.video_id = p.channelId
  WHERE c.uuid IS NOT NULL AND c.barrage_content IS NOT NULL),
comment_all AS (
  SELECT *, CASE WHEN length(bid) > 5 OR length(activityId) > 50 OR length(channelId) > 50
                   OR length(uuid) > 50 OR length(barrage) > 255 OR length(ip) > 20
                 THEN 'length' END AS reason
  FROM comment_tagged
  UNION ALL
  SELECT date, bid, hour, minute, NULL, coalesce(video_id, '-1'), uuid, barrage_content,
         coalesce(ip, '-1'), CASE WHEN uuid IS NULL THEN 'null_user' ELSE 'null_text' END
  FROM comment_base WHERE uuid IS NULL OR barrage_content IS NULL),
comments AS (
  SELECT date, bid, hour, minute, activityId, channelId, uuid, barrage, ip
  FROM comment_all WHERE reason IS NULL)"""

GIFT_CHECKS_CTE = r"""
gift_base AS (
  SELECT CAST(ctime AS DATE) AS date, CAST(hour(ctime) AS INTEGER) AS hour,
         CAST(minute(ctime) AS INTEGER) AS minute, day, invokerSource, type, from_uid, to_uid,
         gid, ip, popularity_inc, total_price
  FROM gift_events),
gift_rolled AS (
  SELECT date, hour, minute, invokerSource, type, from_uid, to_uid, gid, ip,
         sum(popularity_inc) AS pi, sum(total_price) AS tp
  FROM gift_base WHERE date = day
  GROUP BY date, hour, minute, invokerSource, type, from_uid, to_uid, gid, ip),
gift_mapped AS (
  SELECT date,
         CASE invokerSource WHEN 'pcweb' THEN '2' WHEN 'phone' THEN '13' WHEN 'pcclient' THEN '8'
                            WHEN 'zbapp' THEN '14' WHEN 'tvapp' THEN '15' ELSE '' END AS bid,
         hour, minute, coalesce(type, '') AS mode, coalesce(from_uid, '') AS from_uuid,
         coalesce(to_uid, '') AS to_uuid,
         CASE WHEN gid >= 0 THEN CAST(gid AS VARCHAR) ELSE '' END AS gid, coalesce(ip, '') AS ip,
         CAST(CASE WHEN pi >= 0 THEN pi ELSE 0 END AS BIGINT) AS popularity_inc,
         CAST(CASE WHEN tp >= 0 THEN tp ELSE 0 END AS BIGINT) AS total_price
  FROM gift_rolled),
gift_all AS (
  SELECT *, date AS audit_date,
         CASE WHEN length(bid) > 5 OR length(mode) > 5 OR length(from_uuid) > 50
                OR length(to_uuid) > 50 OR length(gid) > 5 OR length(ip) > 20
              THEN 'length' END AS reason
  FROM gift_mapped
  UNION ALL
  SELECT date, NULL, hour, minute, NULL, NULL, NULL, NULL, NULL, NULL, NULL, day, 'late'
  FROM gift_base WHERE date <> day),
gifts AS (
  SELECT date, bid, hour, minute, mode, from_uuid, to_uuid, gid, ip, popularity_inc, total_price
  FROM gift_all WHERE reason IS NULL)"""

PAYMENT_CHECKS_CTE = r"""
payment_rows AS (
  SELECT DATE '1970-01-01' + CAST(floor(create_time / 86400) AS INTEGER) AS date,
         CASE platform_id WHEN '1030' THEN '15' WHEN '1036' THEN '15' WHEN '110' THEN '1'
                          WHEN '103' THEN '1' WHEN '1032' THEN '14' END AS bid,
         CAST(floor((((create_time % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS hour,
         CAST(floor((((create_time % 3600) + 3600) % 3600) / 60) AS INTEGER) AS minute,
         coalesce(product_id, '') AS product_id, coalesce(title, '') AS title,
         coalesce(pay_account, '') AS uuid,
         CAST(sign(paid_amount) * ((abs(paid_amount) + 50) // 100) AS BIGINT) AS money
  FROM pay_orders
  WHERE platform_id IN ('1030', '1036', '110', '103', '1032') AND status = '3'
    AND paid_amount IS NOT NULL AND paid_amount <> 0),
payment_all AS (
  SELECT *, CASE WHEN length(product_id) > 10 OR length(title) > 100 OR length(uuid) > 50
                 THEN 'length' END AS reason
  FROM payment_rows),
payments AS (
  SELECT date, bid, hour, minute, product_id, title, uuid, money
  FROM payment_all WHERE reason IS NULL)"""

LIVE_VIEW_CHECKS_CTE = r"""
live_view_rows AS (
  SELECT make_date(year, month, day) AS date, hour, '14' AS bid, coalesce(uid, '') AS uuid,
         coalesce(vid, '') AS vid, coalesce(liveid, '') AS liveid, coalesce(did, '') AS did,
         type
  FROM live_view_hours),
live_view_all AS (
  SELECT *, CASE WHEN length(uuid) > 50 OR length(vid) > 11 OR length(liveid) > 50
                   OR length(did) > 50 THEN 'length' END AS reason
  FROM live_view_rows),
live_views AS (
  SELECT date, hour, bid, uuid, vid, liveid, did, type FROM live_view_all WHERE reason IS NULL)"""

FACTS_CTE = ",".join([PLAY_CHECKS_CTE, COMMENT_CHECKS_CTE, GIFT_CHECKS_CTE, PAYMENT_CHECKS_CTE])

PLAY_FACTS_SQL = f"WITH {PLAY_CHECKS_CTE}\nSELECT * FROM plays"

PLAY_LINE_REJECTS_SQL = (f"WITH {PLAY_CHECKS_CTE}\n"
                         "SELECT log_path, line_no, reason FROM play_all WHERE reason IS NOT NULL")

COMMENT_FACTS_SQL = f"WITH {COMMENT_CHECKS_CTE}\nSELECT * FROM comments"

GIFT_FACTS_SQL = f"WITH {GIFT_CHECKS_CTE}\nSELECT * FROM gifts"

PAYMENT_FACTS_SQL = f"WITH {PAYMENT_CHECKS_CTE}\nSELECT * FROM payments"

LIVE_VIEW_FACTS_SQL = f"WITH {LIVE_VIEW_CHECKS_CTE}\nSELECT * FROM live_views"

FACT_LOAD_AUDIT_SQL = f"""WITH {FACTS_CTE}, {LIVE_VIEW_CHECKS_CTE},
audited AS (
  SELECT 'plays' AS fact, date, reason FROM play_all
  UNION ALL SELECT 'comments', date, reason FROM comment_all
  UNION ALL SELECT 'gifts', date, reason FROM gift_all
  UNION ALL SELECT 'payments', date, reason FROM payment_all
  UNION ALL SELECT 'live_views', date, reason FROM live_view_all)
SELECT fact, date, CAST(count(*) AS BIGINT) AS candidates,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS loaded,
       round(100.0 * count(*) FILTER (WHERE reason IS NULL) / count(*), 5) AS pct
FROM audited WHERE reason IS NULL OR reason = 'length'
GROUP BY fact, date"""

FACT_REJECT_COUNTS_SQL = f"""WITH {FACTS_CTE}, {LIVE_VIEW_CHECKS_CTE},
rejects AS (
  SELECT 'plays' AS fact, folder_day AS date, reason FROM play_all
  UNION ALL SELECT 'comments', date, reason FROM comment_all
  UNION ALL SELECT 'gifts', audit_date, reason FROM gift_all
  UNION ALL SELECT 'payments', date, reason FROM payment_all
  UNION ALL SELECT 'live_views', date, reason FROM live_view_all)
SELECT fact, date, reason, CAST(count(*) AS BIGINT) AS rows
FROM rejects WHERE reason IS NOT NULL GROUP BY fact, date, reason"""

# ----------------------------------------------------------- engagement


def _engagement_cte(plays: str, comments: str, gifts: str, name: str) -> str:
    return f"""
{name}_vv AS (SELECT date, uuid, count(*) AS vv_num FROM {plays} WHERE uuid <> ''
              GROUP BY date, uuid),
{name}_barrage AS (SELECT date, uuid, count(*) AS barrage_num FROM {comments}
                   GROUP BY date, uuid),
{name}_gift AS (SELECT date, from_uuid AS uuid, count(*) AS gift_num,
                       sum(total_price) AS gift_price
                FROM {gifts} GROUP BY date, from_uuid),
{name}_money AS (SELECT date, uuid, sum(money) AS money FROM payments GROUP BY date, uuid),
{name}_active AS (
  SELECT coalesce(v.date, b.date, g.date) AS date, coalesce(v.uuid, b.uuid, g.uuid) AS uuid,
         v.vv_num, b.barrage_num, g.gift_num, g.gift_price
  FROM {name}_vv v
  FULL OUTER JOIN {name}_barrage b ON v.date = b.date AND v.uuid = b.uuid
  FULL OUTER JOIN {name}_gift g ON coalesce(v.date, b.date) = g.date
                               AND coalesce(v.uuid, b.uuid) = g.uuid),
{name} AS (
  SELECT a.date, a.uuid, CAST(coalesce(a.vv_num, 0) AS BIGINT) AS vv_num,
         CAST(coalesce(a.barrage_num, 0) AS BIGINT) AS barrage_num,
         CAST(coalesce(a.gift_num, 0) AS BIGINT) AS gift_num,
         CAST(coalesce(a.gift_price, 0) AS BIGINT) AS gift_price,
         CAST(coalesce(m.money, 0) AS BIGINT) AS money
  FROM {name}_active a LEFT JOIN {name}_money m ON a.date = m.date AND a.uuid = m.uuid)"""


ENGAGEMENT_CTE = f"{FACTS_CTE},{_engagement_cte('plays', 'comments', 'gifts', 'engagement')}"

CAMPAIGN_CTE = f"""{FACTS_CTE},
campaign_channels AS (SELECT DISTINCT channelId FROM live_channels WHERE activityId = '1001'),
campaign_cast AS (SELECT DISTINCT uid FROM live_users
                  WHERE id BETWEEN 10000001 AND 10000019 AND uid IS NOT NULL),
campaign_plays AS (SELECT * FROM plays WHERE sourceId IN (SELECT channelId FROM campaign_channels)),
campaign_comments AS (SELECT * FROM comments WHERE activityId = '1001'),
campaign_gifts AS (SELECT * FROM gifts WHERE to_uuid IN (SELECT uid FROM campaign_cast)),
{_engagement_cte('campaign_plays', 'campaign_comments', 'campaign_gifts', 'campaign')}"""

DAILY_ENGAGEMENT_SQL = f"WITH {ENGAGEMENT_CTE}\nSELECT * FROM engagement"

CAMPAIGN_ENGAGEMENT_SQL = f"WITH {CAMPAIGN_CTE}\nSELECT * FROM campaign"

NEW_USERS_CTE = """
new_users AS (SELECT min(date) AS date, uuid FROM engagement
              WHERE date >= DATE '2024-05-01' GROUP BY uuid)"""

CAMPAIGN_NEW_USERS_CTE = """
campaign_new_users AS (SELECT min(date) AS date, uuid FROM campaign
                       WHERE date >= DATE '2024-05-01' GROUP BY uuid)"""

NEW_USERS_SQL = f"WITH {ENGAGEMENT_CTE},{NEW_USERS_CTE}\nSELECT date, uuid FROM new_users"

CAMPAIGN_NEW_USERS_SQL = (f"WITH {CAMPAIGN_CTE},{CAMPAIGN_NEW_USERS_CTE}\n"
                          "SELECT date, uuid FROM campaign_new_users")


def _profiles_cte(users: str) -> str:
    fields = ["birthday", "sex", "province", "city", "nickname", "mobile", "isVip",
              "vipExpiretime"]
    extract = ",\n         ".join(
        f"CASE WHEN json_exists(j, '$.{f}') THEN json_extract_string(j, '$.{f}') ELSE '' END AS {f}"
        for f in fields)
    return f"""
replies AS (SELECT DISTINCT uuid, profile_json FROM user_profiles),
reply_fields AS (
  SELECT uuid, CAST(profile_json AS JSON) AS j FROM replies WHERE json_valid(profile_json)),
profile_values AS (
  SELECT uuid,
         {extract}
  FROM reply_fields),
profile_rows AS (
  SELECT n.date, n.uuid, nullif(p.birthday, '1970-01-01') AS birthday, p.sex, p.province,
         p.city, p.nickname, p.mobile, p.isVip, p.vipExpiretime
  FROM {users} n JOIN profile_values p ON n.uuid = p.uuid),
profiles AS (
  SELECT * FROM profile_rows
  WHERE NOT coalesce(length(birthday) > 50 OR length(province) > 50 OR length(city) > 50
                     OR length(nickname) > 50 OR length(vipExpiretime) > 50
                     OR length(sex) > 10 OR length(isVip) > 10 OR length(mobile) > 20, false))"""


NEW_USER_PROFILES_SQL = (f"WITH {ENGAGEMENT_CTE},{NEW_USERS_CTE},{_profiles_cte('new_users')}\n"
                         "SELECT * FROM profiles")

CAMPAIGN_NEW_USER_PROFILES_SQL = (
    f"WITH {CAMPAIGN_CTE},{CAMPAIGN_NEW_USERS_CTE},{_profiles_cte('campaign_new_users')}\n"
    "SELECT * FROM profiles")

ENGAGEMENT_BACKFILL_SQL = (f"WITH {ENGAGEMENT_CTE}\nSELECT * FROM engagement "
                           "WHERE date BETWEEN DATE '2024-05-03' AND DATE '2024-05-09'")

CAMPAIGN_ENGAGEMENT_BACKFILL_SQL = (f"WITH {CAMPAIGN_CTE}\nSELECT * FROM campaign "
                                    "WHERE date BETWEEN DATE '2024-05-03' AND DATE '2024-05-09'")

NEW_USERS_BACKFILL_SQL = (f"WITH {ENGAGEMENT_CTE},{NEW_USERS_CTE}\nSELECT date, uuid "
                          "FROM new_users WHERE date BETWEEN DATE '2024-05-06' AND DATE '2024-05-10'")

CAMPAIGN_NEW_USERS_BACKFILL_SQL = (
    f"WITH {CAMPAIGN_CTE},{CAMPAIGN_NEW_USERS_CTE}\nSELECT date, uuid FROM campaign_new_users "
    "WHERE date BETWEEN DATE '2024-05-06' AND DATE '2024-05-10'")

LIVE_VIEW_BACKFILL_SQL = (f"WITH {LIVE_VIEW_CHECKS_CTE}\nSELECT * FROM live_views "
                          "WHERE date BETWEEN DATE '2024-05-02' AND DATE '2024-05-11'")

ENGAGEMENT_CALENDAR_SQL = f"""WITH {ENGAGEMENT_CTE},{NEW_USERS_CTE},
days AS (SELECT CAST(d AS DATE) AS date
         FROM generate_series(DATE '2024-05-01', DATE '2024-05-16', INTERVAL 1 DAY) t(d))
SELECT d.date,
       CAST((SELECT count(*) FROM engagement e WHERE e.date = d.date) AS BIGINT) AS active_users,
       CAST((SELECT count(*) FROM new_users n WHERE n.date = d.date) AS BIGINT) AS new_users
FROM days d"""

CAMPAIGN_DAILY_TOTALS_SQL = f"""WITH {CAMPAIGN_CTE}
SELECT date, CAST(count(*) AS BIGINT) AS users, CAST(sum(vv_num) AS BIGINT) AS vv_num,
       CAST(sum(barrage_num) AS BIGINT) AS barrage_num, CAST(sum(gift_num) AS BIGINT) AS gift_num,
       CAST(sum(gift_price) AS BIGINT) AS gift_price, CAST(sum(money) AS BIGINT) AS money
FROM campaign GROUP BY date"""

NEW_USER_DAILY_COUNTS_SQL = f"""WITH {ENGAGEMENT_CTE},{NEW_USERS_CTE},{_profiles_cte('new_users')}
SELECT n.date, CAST(count(*) AS BIGINT) AS new_users,
       CAST((SELECT count(*) FROM profiles p WHERE p.date = n.date) AS BIGINT) AS with_profile,
       CAST((SELECT count(*) FROM profiles p WHERE p.date = n.date AND p.isVip = '1') AS BIGINT)
         AS vip
FROM new_users n GROUP BY n.date"""

PLATFORM_DAILY_SUMMARY_SQL = f"""WITH {FACTS_CTE},
keys AS (SELECT date, bid FROM plays UNION SELECT date, bid FROM comments
         UNION SELECT date, bid FROM gifts UNION SELECT date, bid FROM payments)
SELECT k.date, k.bid,
  CAST((SELECT count(*) FROM plays x WHERE x.date = k.date AND x.bid IS NOT DISTINCT FROM k.bid) AS BIGINT) AS plays,
  CAST((SELECT count(*) FROM comments x WHERE x.date = k.date AND x.bid IS NOT DISTINCT FROM k.bid) AS BIGINT) AS comments,
  CAST((SELECT count(*) FROM gifts x WHERE x.date = k.date AND x.bid IS NOT DISTINCT FROM k.bid) AS BIGINT) AS gift_rows,
  CAST(coalesce((SELECT sum(total_price) FROM gifts x WHERE x.date = k.date AND x.bid IS NOT DISTINCT FROM k.bid), 0) AS BIGINT) AS gift_price,
  CAST((SELECT count(*) FROM payments x WHERE x.date = k.date AND x.bid IS NOT DISTINCT FROM k.bid) AS BIGINT) AS payments,
  CAST(coalesce((SELECT sum(money) FROM payments x WHERE x.date = k.date AND x.bid IS NOT DISTINCT FROM k.bid), 0) AS BIGINT) AS money
FROM keys k"""

HOURLY_ACTIVITY_SQL = f"""WITH {FACTS_CTE},{LIVE_VIEW_CHECKS_CTE},
keys AS (SELECT date, hour FROM plays UNION SELECT date, hour FROM comments
         UNION SELECT date, hour FROM gifts UNION SELECT date, hour FROM live_views)
SELECT k.date, k.hour,
  CAST((SELECT count(*) FROM plays x WHERE x.date = k.date AND x.hour = k.hour) AS BIGINT) AS plays,
  CAST((SELECT count(*) FROM comments x WHERE x.date = k.date AND x.hour = k.hour) AS BIGINT) AS comments,
  CAST((SELECT count(*) FROM gifts x WHERE x.date = k.date AND x.hour = k.hour) AS BIGINT) AS gift_rows,
  CAST((SELECT count(*) FROM live_views x WHERE x.date = k.date AND x.hour = k.hour) AS BIGINT) AS live_views
FROM keys k"""

TOP_GIFT_RECIPIENTS_SQL = f"""WITH {GIFT_CHECKS_CTE},
per_host AS (
  SELECT date, to_uuid, CAST(sum(total_price) AS BIGINT) AS gift_price,
         CAST(count(*) AS BIGINT) AS gift_rows,
         CAST(count(DISTINCT CASE WHEN from_uuid <> '' THEN from_uuid END) AS BIGINT) AS senders
  FROM gifts WHERE to_uuid <> '' GROUP BY date, to_uuid),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY gift_price DESC, to_uuid ASC)
                 AS INTEGER) AS rank
  FROM per_host)
SELECT date, rank, to_uuid, gift_price, gift_rows, senders FROM ranked WHERE rank <= 10"""

CHANNEL_COMMENT_COUNTS_SQL = f"""WITH {COMMENT_CHECKS_CTE}
SELECT date, activityId, CAST(count(*) AS BIGINT) AS comments,
       CAST(count(DISTINCT CASE WHEN uuid <> '' THEN uuid END) AS BIGINT) AS commenters,
       CAST(count(DISTINCT CASE WHEN channelId <> '-1' THEN channelId END) AS BIGINT) AS channels
FROM comments GROUP BY date, activityId"""

# ----------------------------------------------------------------- names

HOST_NAMES_SQL = """
WITH ids AS (SELECT DISTINCT vid FROM live_view_hours WHERE type = 1),
pairs AS (SELECT DISTINCT u.id, u.nickName FROM ids JOIN live_users u
          ON ids.vid = CAST(u.id AS VARCHAR)),
counted AS (SELECT id, count(*) AS n FROM pairs GROUP BY id)
SELECT p.id, p.nickName AS name FROM pairs p JOIN counted c ON p.id = c.id WHERE c.n = 1"""

AMBIGUOUS_HOST_IDS_SQL = """
WITH ids AS (SELECT DISTINCT vid FROM live_view_hours WHERE type = 1),
pairs AS (SELECT DISTINCT u.id, u.nickName FROM ids JOIN live_users u
          ON ids.vid = CAST(u.id AS VARCHAR))
SELECT id, CAST(count(*) AS BIGINT) AS names FROM pairs GROUP BY id HAVING count(*) >= 2"""

HOST_STREAM_NAMES_SQL = """
WITH pairs AS (SELECT DISTINCT vid, liveid FROM live_view_hours WHERE type = 2)
SELECT u.id, u.uid, min(u.nickName) AS name
FROM pairs p JOIN live_users u ON p.vid = CAST(u.id AS VARCHAR) AND p.liveid = u.uid
GROUP BY u.id, u.uid"""

HOST_STREAM_NAME_MISSES_SQL = """
SELECT DISTINCT vid, liveid FROM live_view_hours h
WHERE type = 2 AND NOT EXISTS (SELECT 1 FROM live_users u
                               WHERE h.vid = CAST(u.id AS VARCHAR) AND h.liveid = u.uid)"""

ROOM_NAMES_SQL = """
WITH ids AS (SELECT DISTINCT vid FROM live_view_hours WHERE type = 3)
SELECT DISTINCT r.id, r.name FROM ids JOIN live_rooms r ON ids.vid = CAST(r.id AS VARCHAR)"""

UNNAMED_STREAMS_SQL = """
SELECT DISTINCT 1 AS type, vid FROM live_view_hours h
WHERE type = 1 AND NOT EXISTS (SELECT 1 FROM live_users u WHERE h.vid = CAST(u.id AS VARCHAR))
UNION
SELECT DISTINCT 3 AS type, vid FROM live_view_hours h
WHERE type = 3 AND NOT EXISTS (SELECT 1 FROM live_rooms r WHERE h.vid = CAST(r.id AS VARCHAR))"""

STREAM_NAMES_SQL = f"""
WITH host AS ({HOST_NAMES_SQL}),
pair AS ({HOST_STREAM_NAMES_SQL}),
room AS ({ROOM_NAMES_SQL})
SELECT 1 AS type, CAST(id AS VARCHAR) AS vid, CAST(NULL AS VARCHAR) AS uid, name FROM host
UNION ALL SELECT 2, CAST(id AS VARCHAR), uid, name FROM pair
UNION ALL SELECT 3, CAST(id AS VARCHAR), NULL, name FROM room"""

LIVE_STREAM_DAILY_AUDIENCE_CTE = f"""{LIVE_VIEW_CHECKS_CTE},
audience AS (
  SELECT date, type, vid, CAST(count(*) AS BIGINT) AS views,
         CAST(count(DISTINCT CASE WHEN uuid <> '' THEN uuid END) AS BIGINT) AS viewers,
         CAST(count(DISTINCT CASE WHEN did <> '' THEN did END) AS BIGINT) AS devices
  FROM live_views GROUP BY date, type, vid)"""

LIVE_STREAM_DAILY_AUDIENCE_SQL = f"WITH {LIVE_STREAM_DAILY_AUDIENCE_CTE}\nSELECT * FROM audience"

NAMED_STREAM_AUDIENCE_SQL = f"""WITH {LIVE_STREAM_DAILY_AUDIENCE_CTE},
host AS ({HOST_NAMES_SQL}),
room AS ({ROOM_NAMES_SQL})
SELECT a.*,
  CASE WHEN a.type = 1 THEN (SELECT h.name FROM host h WHERE CAST(h.id AS VARCHAR) = a.vid)
       WHEN a.type = 3 THEN (SELECT min(r.name) FROM room r WHERE CAST(r.id AS VARCHAR) = a.vid)
  END AS name
FROM audience a"""

HOST_DAILY_INCOME_SQL = f"""WITH {GIFT_CHECKS_CTE},
hosts AS (SELECT DISTINCT id, uid FROM live_users WHERE uid IS NOT NULL),
names AS (SELECT id, min(nickName) AS name FROM live_users GROUP BY id)
SELECT g.date, h.id, n.name, CAST(count(*) AS BIGINT) AS gift_rows,
       CAST(sum(g.total_price) AS BIGINT) AS gift_price,
       CAST(count(DISTINCT CASE WHEN g.from_uuid <> '' THEN g.from_uuid END) AS BIGINT) AS senders
FROM gifts g JOIN hosts h ON g.to_uuid = h.uid LEFT JOIN names n ON h.id = n.id
GROUP BY g.date, h.id, n.name"""

# ------------------------------------------------------------- approximate

APPROX_DAILY_VIEWERS_SQL = """
SELECT make_date(year, month, day) AS date,
       CAST(count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS DOUBLE) AS viewers
FROM live_view_hours GROUP BY 1"""

APPROX_STREAM_VIEWERS_SQL = """
SELECT make_date(year, month, day) AS date, vid,
       CAST(count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS DOUBLE) AS viewers
FROM live_view_hours WHERE vid IS NOT NULL GROUP BY 1, 2"""

APPROX_ACTIVE_USERS_SQL = f"""WITH {FACTS_CTE},
ids AS (SELECT date, uuid FROM plays UNION ALL SELECT date, uuid FROM comments
        UNION ALL SELECT date, from_uuid FROM gifts UNION ALL SELECT date, uuid FROM payments)
SELECT date, CAST(count(DISTINCT CASE WHEN uuid <> '' THEN uuid END) AS DOUBLE) AS users
FROM ids GROUP BY date"""

# --------------------------------------------------------------- page flow

PAGE_CLASS_CASE = """CASE {t}
    WHEN '点播' THEN '播放页' WHEN '演唱会直播' THEN '播放页' WHEN '电视直播' THEN '播放页'
    WHEN '原生弹幕直播页' THEN '播放页'
    WHEN '搜索' THEN '功能页' WHEN '正在缓存页' THEN '功能页' WHEN '我的' THEN '功能页'
    WHEN '已经缓存页' THEN '功能页' WHEN '启动app' THEN '功能页' WHEN '搜索结果页' THEN '功能页'
    WHEN '登陆页' THEN '功能页' WHEN '离线播放' THEN '功能页' WHEN '微信登陆' THEN '功能页'
    WHEN '腾讯登陆' THEN '功能页' WHEN '新浪登陆' THEN '功能页' WHEN '缓存空白页' THEN '功能页'
    WHEN '首页频道页' THEN '频道运营页' WHEN '王牌强档' THEN '频道运营页' WHEN '频道管理' THEN '频道运营页'
    WHEN '专题' THEN '频道运营页' WHEN 'H5页面类' THEN '频道运营页'
    WHEN '播放记录' THEN '其他页' WHEN '收藏' THEN '其他页' WHEN '评论' THEN '其他页'
    WHEN '会员中心' THEN '其他页' WHEN '我的卡券' THEN '其他页' WHEN '会员卡兑换' THEN '其他页'
    WHEN '活动' THEN '其他页' WHEN '设置' THEN '其他页' WHEN '意见反馈' THEN '其他页'
    WHEN '剧集列表' THEN '其他页' WHEN '开通会员' THEN '其他页' WHEN '我的观影券' THEN '其他页'
    WHEN '我的订单' THEN '其他页' WHEN '会员片库' THEN '其他页' WHEN '个人资料编辑' THEN '其他页'
    WHEN '关于' THEN '其他页' WHEN '片库页面类' THEN '其他页'
    ELSE 'top100以外页面合集' END"""


def _page_type(p: str) -> str:
    return (f"CASE WHEN {p} = '' THEN '启动app' WHEN {p} IS NOT NULL "
            f"THEN string_split({p}, '||')[1] END")


def _page_title(p: str) -> str:
    return (f"CASE WHEN {p} = '' THEN '' WHEN {p} IS NOT NULL "
            f"THEN coalesce(string_split({p}, '||')[2], '') END")


PAGE_TYPES_SQL = f"""
WITH pages AS (SELECT ref AS page FROM page_edges WHERE ref IS NOT NULL
               UNION SELECT url FROM page_edges WHERE url IS NOT NULL
               UNION SELECT '其他页'),
typed AS (SELECT page, {_page_type('page')} AS url_1, {_page_title('page')} AS vid_title
          FROM pages)
SELECT page, url_1, vid_title, {PAGE_CLASS_CASE.format(t='url_1')} AS url_2 FROM typed"""

FOCUS_FILTER = ("('首页频道页||推荐', '首页频道页||少儿', '首页频道页||体育', '首页频道页||音乐', "
                "'首页频道页||纪实', '王牌强档')")
REPORT_FILTER = "date BETWEEN DATE '2024-05-01' AND DATE '2024-05-07' AND bid IN ('12', '9')"

FOCUS_PAGE_STATS_SQL = f"""
SELECT url AS focus, date, bid, pv, entrypagecount, exitpagecount, uv FROM page_stats
WHERE url IN {FOCUS_FILTER} AND {REPORT_FILTER}"""


def _flow_cte(direction: str) -> str:
    focus_col, item_col = ("url", "ref") if direction == "in" else ("ref", "url")
    other = "url" if item_col == "ref" else "ref"
    return f"""
{direction}_rows AS (
  SELECT {focus_col} AS focus, date, bid, ref, url, pv, uv,
         rank() OVER (PARTITION BY {focus_col}, date, bid ORDER BY pv DESC NULLS FIRST) AS rk
  FROM page_edges WHERE {focus_col} IN {FOCUS_FILTER} AND {REPORT_FILTER}),
{direction}_bucketed AS (
  SELECT focus, date, bid,
         CASE WHEN rk <= 100 THEN {item_col} ELSE '其他页' END AS {item_col}, {other}, pv, uv
  FROM {direction}_rows),
{direction}_grouped AS (
  SELECT focus, '{direction}' AS direction, date, bid, ref, url,
         CAST(sum(uv) AS BIGINT) AS uv, CAST(sum(pv) AS BIGINT) AS pv
  FROM {direction}_bucketed GROUP BY focus, date, bid, ref, url),
{direction}_flow AS (
  SELECT *, {_page_type(item_col)} AS url_1, {_page_title(item_col)} AS vid_title
  FROM {direction}_grouped),
{direction}_classified AS (
  SELECT focus, direction, date, bid, ref, url, uv, pv, url_1, vid_title,
         {PAGE_CLASS_CASE.format(t='url_1')} AS url_2
  FROM {direction}_flow)"""


FLOW_CTE = f"{_flow_cte('in')},{_flow_cte('out')},\nflow AS (SELECT * FROM in_classified UNION ALL SELECT * FROM out_classified)"

INBOUND_FLOW_SQL = f"WITH {_flow_cte('in')}\nSELECT * FROM in_classified"

OUTBOUND_FLOW_SQL = f"WITH {_flow_cte('out')}\nSELECT * FROM out_classified"

PAGE_FLOW_REPORT_SQL = f"WITH {FLOW_CTE}\nSELECT * FROM flow"

FLOW_TOTALS_SQL = f"""WITH {FLOW_CTE},
focus AS (SELECT unnest(['首页频道页||推荐', '首页频道页||少儿', '首页频道页||体育', '首页频道页||音乐',
                         '首页频道页||纪实', '王牌强档']) AS focus)
SELECT f.focus, DATE '2024-05-01' AS start_date, DATE '2024-05-07' AS end_date,
  CAST(coalesce((SELECT sum(pv) FROM flow x WHERE x.focus = f.focus AND direction = 'in'), 0) AS BIGINT) AS inbound_pv,
  CAST(coalesce((SELECT sum(pv) FROM flow x WHERE x.focus = f.focus AND direction = 'out'), 0) AS BIGINT) AS outbound_pv
FROM focus f"""

EXIT_RATE_SQL = f"""WITH s AS ({FOCUS_PAGE_STATS_SQL}),
sums AS (SELECT focus, date, CAST(sum(pv) AS BIGINT) AS pv,
                CAST(sum(exitpagecount) AS BIGINT) AS exitpagecount
         FROM s GROUP BY focus, date)
SELECT focus, date, pv, exitpagecount,
       CASE WHEN pv <> 0 THEN round(CAST(exitpagecount AS DOUBLE) / pv, 4) END AS exitpage_rate
FROM sums"""

FLOW_BY_PAGE_TYPE_SQL = (f"WITH {FLOW_CTE}\nSELECT focus, direction, url_1, "
                         "CAST(sum(pv) AS BIGINT) AS pv FROM flow GROUP BY focus, direction, url_1")

FLOW_BY_PAGE_CLASS_SQL = (f"WITH {FLOW_CTE}\nSELECT focus, direction, url_2, "
                          "CAST(sum(pv) AS BIGINT) AS pv FROM flow GROUP BY focus, direction, url_2")

NEIGHBOUR_PAGE_STATS_SQL = f"""WITH {FLOW_CTE},
near AS (SELECT DISTINCT focus, CASE WHEN direction = 'in' THEN ref ELSE url END AS page FROM flow)
SELECT n.focus, s.date, s.bid, s.url, s.pv, s.uv, s.entrypagecount, s.exitpagecount
FROM page_stats s JOIN near n ON s.url = n.page
WHERE s.date BETWEEN DATE '2024-05-01' AND DATE '2024-05-07' AND s.bid IN ('12', '9')"""

VIDEO_CATALOG_SQL = """
SELECT v.id AS vid, v.title AS vid_title, v.pid, c.title AS pid_title, k.id AS cid,
       k.classcn AS cid_title
FROM videos v, collections c, classes k WHERE v.pid = c.id AND v.rootid = k.id"""

TITLE_TO_VIDEO_SQL = f"""WITH {FLOW_CTE},
catalog AS ({VIDEO_CATALOG_SQL}),
titles AS (SELECT DISTINCT focus, vid_title FROM flow
           WHERE url_1 IN ('点播', '离线播放') AND vid_title <> '')
SELECT t.focus, t.vid_title, min(c.vid) AS vid
FROM titles t JOIN catalog c ON c.vid_title = t.vid_title GROUP BY t.focus, t.vid_title"""

NEIGHBOUR_VIDEO_PLAYS_SQL = f"""
WITH named AS ({TITLE_TO_VIDEO_SQL}),
catalog AS ({VIDEO_CATALOG_SQL})
SELECT n.focus, p.date, p.bid, c.*, p.vv
FROM named n JOIN video_plays p ON p.vid = n.vid JOIN catalog c ON c.vid = n.vid
WHERE p.date BETWEEN DATE '2024-05-01' AND DATE '2024-05-07' AND p.bid IN ('iphone', 'android')"""

ALL_PAGES_FLOW_SQL = """
WITH rows AS (
  SELECT url AS page, 'in' AS direction, date, bid, ref AS neighbour, pv, uv
  FROM page_edges WHERE url IS NOT NULL
  UNION ALL
  SELECT ref, 'out', date, bid, url, pv, uv FROM page_edges WHERE ref IS NOT NULL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY page, direction, date, bid ORDER BY pv DESC NULLS FIRST) AS rk
  FROM rows)
SELECT page, direction, date, bid,
       CASE WHEN rk <= 100 THEN neighbour ELSE '其他页' END AS neighbour,
       CAST(sum(pv) AS BIGINT) AS pv, CAST(sum(uv) AS BIGINT) AS uv
FROM ranked GROUP BY ALL"""

PAGE_REACH_SQL = f"""
WITH RECURSIVE links AS (
  SELECT DISTINCT ref AS src, url AS dst FROM page_edges
  WHERE ref IS NOT NULL AND url IS NOT NULL AND ref <> '' AND pv > 0),
walk(focus, page, hops) AS (
  SELECT unnest(['首页频道页||推荐', '首页频道页||少儿', '首页频道页||体育', '首页频道页||音乐',
                 '首页频道页||纪实', '王牌强档']), unnest(['首页频道页||推荐', '首页频道页||少儿',
                 '首页频道页||体育', '首页频道页||音乐', '首页频道页||纪实', '王牌强档']), 0
  UNION
  SELECT w.focus, l.dst, w.hops + 1 FROM walk w JOIN links l ON w.page = l.src WHERE w.hops < 3)
SELECT focus, page, CAST(min(hops) AS INTEGER) AS hops FROM walk
WHERE page <> focus GROUP BY focus, page"""

DAILY_WAREHOUSE_RUN_SQL = f"""WITH {CAMPAIGN_CTE},{LIVE_VIEW_CHECKS_CTE},
{_engagement_cte('plays', 'comments', 'gifts', 'engagement')},{NEW_USERS_CTE},
{CAMPAIGN_NEW_USERS_CTE},{_profiles_cte('new_users')}
SELECT 'play_facts' AS output, CAST(count(*) AS BIGINT) AS rows FROM plays WHERE date = DATE '2024-05-07'
UNION ALL SELECT 'comment_facts', count(*) FROM comments WHERE date = DATE '2024-05-07'
UNION ALL SELECT 'gift_facts', count(*) FROM gifts WHERE date = DATE '2024-05-07'
UNION ALL SELECT 'payment_facts', count(*) FROM payments WHERE date = DATE '2024-05-07'
UNION ALL SELECT 'live_view_facts', count(*) FROM live_views WHERE date = DATE '2024-05-07'
UNION ALL SELECT 'daily_engagement', count(*) FROM engagement WHERE date = DATE '2024-05-07'
UNION ALL SELECT 'campaign_engagement', count(*) FROM campaign WHERE date = DATE '2024-05-07'
UNION ALL SELECT 'new_users', count(*) FROM new_users WHERE date = DATE '2024-05-07'
UNION ALL SELECT 'campaign_new_users', count(*) FROM campaign_new_users WHERE date = DATE '2024-05-07'
UNION ALL SELECT 'new_user_profiles', count(*) FROM profiles WHERE date = DATE '2024-05-07'"""

NEW_USER_RETENTION_SQL = f"""WITH {ENGAGEMENT_CTE},{NEW_USERS_CTE}
SELECT n.date, CAST(count(*) AS BIGINT) AS new_users,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM engagement e WHERE e.uuid = n.uuid
                                      AND e.date = n.date + 1)) AS BIGINT) AS retained_1d,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM engagement e WHERE e.uuid = n.uuid
                                      AND e.date = n.date + 3)) AS BIGINT) AS retained_3d,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM engagement e WHERE e.uuid = n.uuid
                                      AND e.date = n.date + 7)) AS BIGINT) AS retained_7d
FROM new_users n GROUP BY n.date"""

PAYER_CONVERSION_SQL = f"""WITH {ENGAGEMENT_CTE},
spend AS (SELECT date, uuid, sum(money) AS money FROM payments GROUP BY date, uuid),
days AS (SELECT date FROM engagement UNION SELECT date FROM spend)
SELECT d.date,
  CAST((SELECT count(*) FROM engagement e WHERE e.date = d.date) AS BIGINT) AS active_users,
  CAST((SELECT count(*) FROM engagement e JOIN spend s ON e.date = s.date AND e.uuid = s.uuid
        WHERE e.date = d.date) AS BIGINT) AS paying_active_users,
  CAST((SELECT count(*) FROM spend s WHERE s.date = d.date AND NOT EXISTS (
        SELECT 1 FROM engagement e WHERE e.date = s.date AND e.uuid = s.uuid)) AS BIGINT)
    AS pay_only_users,
  CAST(coalesce((SELECT sum(s.money) FROM spend s JOIN engagement e
                 ON e.date = s.date AND e.uuid = s.uuid WHERE s.date = d.date), 0) AS BIGINT)
    AS active_money,
  CAST(coalesce((SELECT sum(s.money) FROM spend s WHERE s.date = d.date AND NOT EXISTS (
        SELECT 1 FROM engagement e WHERE e.date = s.date AND e.uuid = s.uuid)), 0) AS BIGINT)
    AS pay_only_money
FROM days d"""

# ------------------------------------------------------------- behaviour

USER_ACTIVITY_CTE = f"""{FACTS_CTE},
activity AS (
  SELECT uuid, CAST(date AS TIMESTAMP) + to_minutes(hour * 60 + minute) AS t, kind, money FROM (
    SELECT uuid, date, hour, minute, 'play' AS kind, 0 AS money FROM plays
    UNION ALL SELECT uuid, date, hour, minute, 'comment', 0 FROM comments
    UNION ALL SELECT from_uuid, date, hour, minute, 'gift', 0 FROM gifts
    UNION ALL SELECT uuid, date, hour, minute, 'payment', money FROM payments)
  WHERE uuid <> ''),
marked AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY uuid ORDER BY t) > INTERVAL 30 MINUTE, true) AS opens
  FROM activity),
numbered AS (
  SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY uuid ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit
  FROM marked),
sessions AS (
  SELECT uuid, min(t) AS start_time, max(t) AS end_time, count(*) FILTER (kind = 'play') AS plays,
         count(*) FILTER (kind = 'comment') AS comments, count(*) FILTER (kind = 'gift') AS gift_rows,
         count(*) FILTER (kind = 'payment') AS payments, CAST(sum(money) AS BIGINT) AS money
  FROM numbered GROUP BY uuid, visit)"""

USER_SESSIONS_SQL = f"WITH {USER_ACTIVITY_CTE}\nSELECT * FROM sessions"

PEAK_CONCURRENT_VISITS_SQL = f"""WITH {USER_ACTIVITY_CTE},
open_minutes AS (
  SELECT unnest(generate_series(start_time, end_time, INTERVAL 1 MINUTE)) AS t FROM sessions),
levels AS (SELECT CAST(t AS DATE) AS date, t, count(*) AS open_visits FROM open_minutes GROUP BY t)
SELECT date, open_visits, t AS peak_time FROM levels
QUALIFY row_number() OVER (PARTITION BY date ORDER BY open_visits DESC, t) = 1"""

LAST_TOUCH_REVENUE_SQL = f"""WITH {FACTS_CTE},
touches AS (
  SELECT uuid, t, min(channel) AS channel FROM (
    SELECT uuid, CAST(date AS TIMESTAMP) + to_minutes(hour * 60 + minute) AS t, sourceId AS channel
    FROM plays WHERE sourceId <> ''
    UNION ALL SELECT uuid, CAST(date AS TIMESTAMP) + to_minutes(hour * 60 + minute), channelId
    FROM comments WHERE channelId <> '-1')
  WHERE uuid <> '' GROUP BY uuid, t),
paid AS (SELECT *, CAST(date AS TIMESTAMP) + to_minutes(hour * 60 + minute) AS t FROM payments)
SELECT p.date, touches.channel, count(*) AS payments,
       count(DISTINCT p.uuid) FILTER (p.uuid <> '') AS payers, CAST(sum(p.money) AS BIGINT) AS money
FROM paid p ASOF LEFT JOIN touches ON p.uuid = touches.uuid AND p.t >= touches.t
GROUP BY ALL"""

CAMPAIGN_OVERLAP_SQL = f"""WITH {FACTS_CTE},
members AS (
  SELECT activityId AS campaign, uuid FROM comments
  UNION SELECT c.activityId, p.uuid FROM plays p JOIN live_channels c ON p.sourceId = c.channelId),
valid AS (SELECT * FROM members WHERE uuid <> '' AND campaign <> '-1'),
sizes AS (SELECT campaign, count(*) AS users FROM valid GROUP BY campaign)
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, any_value(x.users) AS users_a,
       any_value(y.users) AS users_b, count(*) AS shared
FROM valid a JOIN valid b ON a.uuid = b.uuid AND a.campaign < b.campaign
JOIN sizes x ON x.campaign = a.campaign JOIN sizes y ON y.campaign = b.campaign
GROUP BY a.campaign, b.campaign"""

USER_LIFETIME_SQL = f"""WITH {FACTS_CTE}, {LIVE_VIEW_CHECKS_CTE},
activity AS (
  SELECT uuid, date, 1 AS plays, 0 AS comments, 0 AS gift_rows, 0 AS gift_price, 0 AS payments, 0 AS money,
         0 AS live_views FROM plays
  UNION ALL SELECT uuid, date, 0, 1, 0, 0, 0, 0, 0 FROM comments
  UNION ALL SELECT from_uuid, date, 0, 0, 1, total_price, 0, 0, 0 FROM gifts
  UNION ALL SELECT uuid, date, 0, 0, 0, 0, 1, money, 0 FROM payments
  UNION ALL SELECT uuid, date, 0, 0, 0, 0, 0, 0, 1 FROM live_views),
totals AS (
  SELECT uuid, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS active_days,
         sum(plays) AS plays, sum(comments) AS comments, sum(gift_rows) AS gift_rows, sum(gift_price) AS gift_price,
         sum(payments) AS payments, sum(money) AS money, sum(live_views) AS live_views
  FROM activity WHERE uuid <> '' GROUP BY uuid),
favourites AS (
  SELECT uuid, vid AS top_vid FROM live_views WHERE vid <> '' GROUP BY uuid, vid
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY count(*) DESC, vid) = 1),
replies AS (SELECT DISTINCT uuid, CAST(profile_json AS JSON) AS j FROM user_profiles WHERE json_valid(profile_json))
SELECT t.*, top_vid,
       CASE WHEN j IS NULL THEN NULL WHEN list_contains(json_keys(j), 'province') THEN j->>'province' ELSE '' END AS province,
       CASE WHEN j IS NULL THEN NULL WHEN list_contains(json_keys(j), 'city') THEN j->>'city' ELSE '' END AS city,
       CASE WHEN j IS NULL THEN NULL WHEN list_contains(json_keys(j), 'isVip') THEN j->>'isVip' ELSE '' END AS "isVip"
FROM totals t LEFT JOIN favourites USING (uuid) LEFT JOIN replies USING (uuid)"""

LATE_DATA_RECOVERY_SQL = f"""
SELECT c.*, o.uuid IS NULL AS is_new
FROM (WITH play_log_lines AS (
        SELECT line_no, value, 'logs/' || substr(value, 1, 4) || '/' || substr(value, 5, 2) || '/'
               || substr(value, 7, 2) || '/a.log' AS log_path FROM main.play_log_lines),
      gift_events AS (SELECT * REPLACE (CAST(ctime AS DATE) AS day) FROM main.gift_events),
      {ENGAGEMENT_CTE}
      SELECT * FROM engagement) c
LEFT JOIN ({DAILY_ENGAGEMENT_SQL}) o ON c.date = o.date AND c.uuid = o.uuid
WHERE o.uuid IS NULL OR (c.vv_num, c.barrage_num, c.gift_num, c.gift_price, c.money)
      <> (o.vv_num, o.barrage_num, o.gift_num, o.gift_price, o.money)"""
