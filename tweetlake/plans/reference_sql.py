"""Reference SQL for the named queries, as DuckDB statements.

Each constant states what a query returns, written independently of the
Spark code: DuckDB parses the JSON itself. They run over views named
``tweet_lines``, ``flat_tweets`` and ``saved_counts`` and the tests compare
each Spark query with its statement.
"""

from __future__ import annotations

# Common table expressions: the classification and fields of every archive
# line (parsed), records (recs), hashtag occurrences of records with an
# author (occ) and typed complete records with the line's reason (typed).
ARCHIVE_PARSE_SQL = r"""
WITH valid AS (
  SELECT archive, line_no, value,
         CASE WHEN coalesce(json_valid(value), false) THEN value END AS j
  FROM tweet_lines
), src AS (
  SELECT archive, line_no, value,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS doc,
         coalesce(json_type(j) = 'OBJECT', false) AS is_obj
  FROM valid
), kinds AS (
  SELECT *,
         json_type(doc, '$.user') AS t_user,
         json_type(doc, '$.place') AS t_place,
         json_type(doc, '$.entities') AS t_entities,
         CASE WHEN json_type(doc, '$.entities') = 'OBJECT'
              THEN json_type(doc, '$.entities.hashtags') END AS t_hashtags
  FROM src
), elems AS (
  SELECT *,
         CASE WHEN t_hashtags = 'ARRAY' THEN json_extract(doc, '$.entities.hashtags[*]') END AS tag_elems
  FROM kinds
), parsed AS (
  SELECT archive, line_no, value,
         NOT is_obj
           OR coalesce(t_user NOT IN ('OBJECT', 'NULL'), false)
           OR coalesce(t_place NOT IN ('OBJECT', 'NULL'), false)
           OR coalesce(t_entities NOT IN ('OBJECT', 'NULL'), false)
           OR coalesce(t_hashtags NOT IN ('ARRAY', 'NULL'), false)
           OR coalesce(NOT list_bool_and(list_transform(tag_elems, lambda x: json_type(x) IN ('OBJECT', 'NULL'))), false)
           AS is_corrupt,
         doc,
         t_user = 'OBJECT' AS user_obj,
         t_place = 'OBJECT' AS place_obj,
         tag_elems
  FROM elems
), sound_docs AS (
  SELECT *, CASE WHEN NOT is_corrupt THEN doc END AS sound FROM parsed
), lines_classified AS (
  SELECT archive, line_no, value, sound, is_corrupt,
         coalesce(list_contains(json_keys(sound), 'delete'), false) AS is_delete,
         coalesce(list_contains(json_keys(sound), 'lang'), false) AS has_lang,
         NOT is_corrupt AND coalesce(user_obj, false) AS has_user,
         NOT is_corrupt AND coalesce(place_obj, false) AS has_place,
         sound ->> '$.id' AS id,
         sound ->> '$.created_at' AS created_at,
         sound ->> '$.text' AS text,
         sound ->> '$.retweet_count' AS retweet_count,
         sound ->> '$.lang' AS lang,
         CASE WHEN user_obj THEN sound ->> '$.user.id' END AS user_id,
         CASE WHEN user_obj THEN sound ->> '$.user.screen_name' END AS screen_name,
         CASE WHEN place_obj THEN sound ->> '$.place.country' END AS country,
         CASE WHEN NOT is_corrupt THEN list_transform(tag_elems, lambda x: x ->> '$.text') END AS hashtags
  FROM sound_docs
), recs AS (
  SELECT *,
         timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS created
  FROM lines_classified WHERE NOT is_corrupt AND NOT is_delete
), occ AS (
  SELECT archive, line_no, id, coalesce(screen_name, 'null') AS screen_name,
         coalesce(t.tag, 'null') AS hashtag, lang, country, has_lang, has_place, created
  FROM recs, unnest(hashtags) AS t(tag)
  WHERE has_user
), typed AS (
  SELECT l.*,
         CASE WHEN regexp_full_match(id, '-?[0-9]{1,19}') THEN TRY_CAST(id AS BIGINT) END AS tweet_id,
         timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS created_ts,
         CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS user_id_long,
         CASE WHEN regexp_full_match(retweet_count, '-?[0-9]{1,19}') THEN TRY_CAST(retweet_count AS BIGINT) END AS retweet_count_long
  FROM lines_classified l
), classified AS (
  SELECT *,
         CASE WHEN is_corrupt THEN 'corrupt'
              WHEN is_delete THEN 'delete'
              WHEN tweet_id IS NULL OR created_ts IS NULL OR text IS NULL OR user_id_long IS NULL
                   OR retweet_count_long IS NULL OR hashtags IS NULL THEN 'incomplete'
         END AS reason
  FROM typed
), complete AS (
  SELECT archive, line_no, tweet_id, created_ts AS created_at, text, user_id_long AS user_id,
         retweet_count_long AS retweet_count, hashtags, lang, country
  FROM classified WHERE reason IS NULL
)
"""

PARSED_RECORDS_SQL = ARCHIVE_PARSE_SQL + """
SELECT archive, line_no, is_corrupt, is_delete, has_lang, has_user, has_place,
       id, screen_name, lang, country, hashtags
FROM lines_classified
"""

REJECTED_LINES_SQL = ARCHIVE_PARSE_SQL + """
SELECT archive, line_no, value, reason FROM classified WHERE reason IS NOT NULL
"""

INGEST_STATS_SQL = ARCHIVE_PARSE_SQL + """
SELECT count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS tweets,
       count(*) FILTER (WHERE reason = 'delete') AS deletes,
       count(*) FILTER (WHERE reason = 'corrupt') AS corrupt,
       count(*) FILTER (WHERE reason = 'incomplete') AS incomplete
FROM classified
"""

ARCHIVE_QUALITY_SQL = ARCHIVE_PARSE_SQL + """
SELECT archive, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS tweets,
       count(*) FILTER (WHERE reason = 'delete') AS deletes,
       count(*) FILTER (WHERE reason = 'corrupt') AS corrupt,
       count(*) FILTER (WHERE reason = 'incomplete') AS incomplete
FROM classified GROUP BY archive
"""

HASHTAG_OCCURRENCES_SQL = ARCHIVE_PARSE_SQL + """
SELECT archive, line_no, id, screen_name, hashtag FROM occ
"""

NORMALIZED_TWEETS_SQL = ARCHIVE_PARSE_SQL + """
SELECT tweet_id, created_at, text, user_id, retweet_count, hashtags, lang, country FROM complete
"""

DUPLICATE_TWEET_IDS_SQL = ARCHIVE_PARSE_SQL + """
SELECT tweet_id, count(*) AS copies, count(DISTINCT (archive, line_no)) AS distinct_lines
FROM complete GROUP BY tweet_id HAVING count(*) >= 2
"""

FIRST_RECORD_HASHTAG_COUNTS_SQL = ARCHIVE_PARSE_SQL + """
, firsts AS (
  SELECT * FROM complete
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY archive, line_no) = 1
)
SELECT coalesce(t.tag, 'null') AS hashtag, count(*) AS n
FROM firsts, unnest(hashtags) AS t(tag) GROUP BY 1
"""

COUNTRY_COUNTS_SQL = ARCHIVE_PARSE_SQL + """
SELECT coalesce(country, 'null') AS country, count(*) AS n FROM recs WHERE has_place GROUP BY 1
"""

LANGUAGE_COUNTS_SQL = ARCHIVE_PARSE_SQL + """
SELECT coalesce(lang, 'null') AS lang, count(*) AS n FROM recs WHERE has_lang GROUP BY 1
"""

FLUX_TWEET_COUNT_SQL = ARCHIVE_PARSE_SQL + """
SELECT screen_name, count(*) AS n FROM recs
WHERE has_user AND screen_name = 'flux_infos_24' GROUP BY 1
"""

FLUX_HASHTAG_COUNTS_SQL = ARCHIVE_PARSE_SQL + """
SELECT hashtag, count(*) AS n FROM occ WHERE screen_name = 'flux_infos_24' GROUP BY 1
"""

HASHTAG_COUNTS_SQL = ARCHIVE_PARSE_SQL + """
SELECT hashtag, count(*) AS n FROM occ GROUP BY 1
"""

NELOOW_FREQUENCY_SQL = ARCHIVE_PARSE_SQL + """
SELECT hashtag, count(*) AS n FROM occ WHERE hashtag = 'neloow' GROUP BY 1
"""

NELOOW_USERS_SQL = ARCHIVE_PARSE_SQL + """
SELECT DISTINCT screen_name FROM occ WHERE hashtag = 'neloow'
"""

TOP_TEN_HASHTAGS_SQL = ARCHIVE_PARSE_SQL + """
SELECT hashtag, count(*) AS n FROM occ GROUP BY 1 ORDER BY n DESC, hashtag LIMIT 10
"""

TOP_TEN_STORED_HASHTAGS_SQL = """
SELECT t.tag AS hashtag, count(*) AS n
FROM flat_tweets, unnest(hashtags) AS t(tag)
WHERE t.tag IS NOT NULL GROUP BY 1 ORDER BY n DESC, hashtag LIMIT 10
"""

TOP_TEN_COUNT_LEVELS_SQL = ARCHIVE_PARSE_SQL + """
, totals AS (SELECT hashtag, count(*) AS n FROM occ GROUP BY 1)
SELECT max(hashtag) AS hashtag, n FROM totals GROUP BY n ORDER BY n DESC LIMIT 10
"""

COUNTRY_LANGUAGE_COUNTS_SQL = ARCHIVE_PARSE_SQL + """
SELECT coalesce(country, 'null') AS country, coalesce(lang, 'null') AS lang, count(*) AS n
FROM recs WHERE has_place AND has_lang GROUP BY 1, 2
"""

DAILY_HASHTAG_COUNTS_SQL = ARCHIVE_PARSE_SQL + """
SELECT CAST(created AS DATE) AS day, hashtag, count(*) AS n
FROM occ WHERE created IS NOT NULL GROUP BY 1, 2
"""

HOURLY_LANGUAGE_COUNTS_SQL = ARCHIVE_PARSE_SQL + """
SELECT date_trunc('hour', created) AS hour, coalesce(lang, 'null') AS lang, count(*) AS n
FROM recs WHERE has_lang AND created IS NOT NULL GROUP BY 1, 2
"""

DAILY_TWEET_COUNTS_SQL = ARCHIVE_PARSE_SQL + """
SELECT CAST(created AS DATE) AS day, count(*) AS tweets, count(DISTINCT screen_name) AS authors
FROM recs WHERE has_user AND created IS NOT NULL GROUP BY 1
"""

HASHTAG_COUNTS_BY_COUNTRY_SQL = ARCHIVE_PARSE_SQL + """
SELECT coalesce(country, 'null') AS country, hashtag, count(*) AS n
FROM occ WHERE has_place GROUP BY 1, 2
"""

HASHTAG_COUNTS_BY_LANGUAGE_SQL = ARCHIVE_PARSE_SQL + """
SELECT coalesce(lang, 'null') AS lang, hashtag, count(*) AS n
FROM occ WHERE has_lang GROUP BY 1, 2
"""

USER_TWEET_COUNTS_SQL = ARCHIVE_PARSE_SQL + """
SELECT coalesce(screen_name, 'null') AS screen_name, count(*) AS n
FROM recs WHERE has_user GROUP BY 1
"""

TOP_TEN_USERS_SQL = USER_TWEET_COUNTS_SQL + """
ORDER BY n DESC, screen_name LIMIT 10
"""

USER_HASHTAG_COUNTS_SQL = ARCHIVE_PARSE_SQL + """
SELECT screen_name, hashtag, count(*) AS n FROM occ GROUP BY 1, 2
"""

HASHTAG_USER_COUNTS_SQL = ARCHIVE_PARSE_SQL + """
SELECT hashtag, count(*) AS n, count(DISTINCT screen_name) AS users FROM occ GROUP BY 1
"""

TOP_THREE_HASHTAGS_PER_COUNTRY_SQL = ARCHIVE_PARSE_SQL + """
, c AS (SELECT coalesce(country, 'null') AS country, hashtag, count(*) AS n
        FROM occ WHERE has_place GROUP BY 1, 2)
SELECT country, CAST(rank AS INTEGER) AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, hashtag) AS rank FROM c)
WHERE rank <= 3
"""

TOP_FIVE_HASHTAGS_PER_DAY_SQL = ARCHIVE_PARSE_SQL + """
, c AS (SELECT CAST(created AS DATE) AS day, hashtag, count(*) AS n
        FROM occ WHERE created IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, hashtag) AS rank FROM c)
WHERE rank <= 5
"""

HASHTAG_PAIRS_SQL = ARCHIVE_PARSE_SQL + """
, sets AS (
  SELECT row_number() OVER () AS rid,
         list_distinct(list_transform(hashtags, lambda t: coalesce(t, 'null'))) AS tags
  FROM recs WHERE has_user),
  tag_rows AS (SELECT rid, unnest(tags) AS tag FROM sets)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM tag_rows a JOIN tag_rows b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY 1, 2
"""

HASHTAG_FIRST_SEEN_SQL = ARCHIVE_PARSE_SQL + """
SELECT hashtag, min(created) AS first_seen, max(created) AS last_seen, count(*) AS n
FROM occ WHERE created IS NOT NULL GROUP BY 1
"""

HASHTAG_CASE_VARIANTS_SQL = ARCHIVE_PARSE_SQL + """
, totals AS (SELECT lower(hashtag) AS folded, hashtag, n
             FROM (SELECT hashtag, count(*) AS n FROM occ GROUP BY 1))
SELECT folded, hashtag, n FROM totals
WHERE folded IN (SELECT folded FROM totals GROUP BY 1 HAVING count(*) >= 2)
"""

ARRIVAL_DELAY_COUNTS_SQL = ARCHIVE_PARSE_SQL + """
, arrived AS (
  SELECT created,
         try_strptime(regexp_extract(archive, '([^/]*)\\.jsonl$', 1), '%Y-%m-%dT%H') AS arrival
  FROM recs WHERE created IS NOT NULL)
SELECT CAST((epoch(arrival) - epoch(date_trunc('hour', created))) // 3600 AS BIGINT) AS delay_hours,
       count(*) AS n
FROM arrived WHERE arrival IS NOT NULL GROUP BY 1
"""

FLUX_PROFILE_SQL = ARCHIVE_PARSE_SQL + """
, tweets AS (SELECT screen_name, count(*) AS tweets FROM recs
             WHERE has_user AND screen_name = 'flux_infos_24' GROUP BY 1),
  tags AS (SELECT hashtag, count(*) AS n FROM occ WHERE screen_name = 'flux_infos_24' GROUP BY 1)
SELECT screen_name, tweets, (SELECT count(*) FROM tags) AS tags,
       (SELECT hashtag FROM tags ORDER BY n DESC, hashtag LIMIT 1) AS top_hashtag
FROM tweets
"""

SAVED_COUNT_CTES = r"""
split AS (
  SELECT run, line_no, value, split_part(run, '/', 2) AS kind,
         CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) ELSE value END AS key,
         CASE WHEN strpos(value, chr(9)) > 0
              THEN trim(substr(value, strpos(value, chr(9)) + 1), ' ' || chr(9) || chr(13)) END AS rest
  FROM saved_counts
), saved AS (
  SELECT run, line_no, value, kind, key,
         CASE WHEN regexp_full_match(rest, '[+-]?[0-9]{1,19}') THEN TRY_CAST(rest AS BIGINT) END AS n
  FROM split
)
"""

SAVED_COUNT_PARSE_SQL = "WITH " + SAVED_COUNT_CTES

SAVED_COUNT_ROWS_SQL = SAVED_COUNT_PARSE_SQL + """
SELECT run, line_no, kind, key, n FROM saved
"""

MERGED_SAVED_COUNTS_SQL = SAVED_COUNT_PARSE_SQL + """
SELECT kind, key, CAST(sum(n) AS BIGINT) AS n FROM saved WHERE n IS NOT NULL GROUP BY 1, 2
"""

SAVED_COUNT_REJECTS_SQL = SAVED_COUNT_PARSE_SQL + """
SELECT run, line_no, value,
       CASE WHEN regexp_full_match(value, '[ \t\r]*') THEN 'blank'
            WHEN strpos(value, chr(9)) = 0 THEN 'no_tab'
            ELSE 'bad_count' END AS reason
FROM saved WHERE n IS NULL
"""

STORED_TABLE_COUNTS_SQL = """
SELECT 'lang' AS dimension, lang AS value, count(*) AS n FROM flat_tweets GROUP BY 2
UNION ALL
SELECT 'country' AS dimension, country AS value, count(*) AS n FROM flat_tweets GROUP BY 2
"""

REFRESHED_HASHTAG_TOTALS_SQL = ARCHIVE_PARSE_SQL + ", " + SAVED_COUNT_CTES + """
SELECT hashtag, CAST(sum(n) AS BIGINT) AS n FROM (
  SELECT key AS hashtag, n FROM saved WHERE kind = 'hashtags' AND n IS NOT NULL
  UNION ALL
  SELECT hashtag, 1 AS n FROM occ)
GROUP BY 1
"""

STORED_COLUMNS = ("tweet_id, timezone('UTC', created_at) AS created_at, text, user_id, "
                  "retweet_count, hashtags, lang, country")

CURRENT_STORED_TWEETS_SQL = f"""
SELECT {STORED_COLUMNS} FROM flat_tweets
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY retweet_count DESC, created_at DESC, text DESC, user_id DESC, lang DESC, country DESC, hashtags DESC) = 1
"""

UPSERTED_TWEETS_SQL = ARCHIVE_PARSE_SQL + f"""
, versions AS (
  SELECT {STORED_COLUMNS}, 0 AS origin FROM flat_tweets
  UNION ALL
  SELECT tweet_id, created_at, text, user_id, retweet_count, hashtags, lang, country, 1 AS origin
  FROM complete)
SELECT tweet_id, created_at, text, user_id, retweet_count, hashtags, lang, country FROM versions
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY retweet_count DESC, origin DESC, created_at DESC, text DESC, user_id DESC, lang DESC, country DESC, hashtags DESC) = 1
"""

TWEETS_AFTER_DELETES_SQL = ARCHIVE_PARSE_SQL + f"""
, deleted AS (
  SELECT CASE WHEN regexp_full_match(notice_id, '-?[0-9]{{1,19}}') THEN TRY_CAST(notice_id AS BIGINT) END AS tweet_id
  FROM (SELECT sound ->> '$.delete.status.id' AS notice_id
        FROM lines_classified WHERE is_delete)),
  all_rows AS (
  SELECT {STORED_COLUMNS} FROM flat_tweets
  UNION ALL
  SELECT tweet_id, created_at, text, user_id, retweet_count, hashtags, lang, country FROM complete)
SELECT * FROM all_rows
WHERE tweet_id NOT IN (SELECT tweet_id FROM deleted WHERE tweet_id IS NOT NULL)
"""

ALL_SOURCE_HASHTAG_TOTALS_SQL = ARCHIVE_PARSE_SQL + """
, cur AS (SELECT * FROM flat_tweets
          QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY retweet_count DESC, created_at DESC, text DESC, user_id DESC, lang DESC, country DESC, hashtags DESC) = 1),
  stored_tags AS (SELECT t.tag AS hashtag FROM cur, unnest(hashtags) AS t(tag) WHERE t.tag IS NOT NULL),
  firsts AS (SELECT * FROM complete
             QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY archive, line_no) = 1),
  new_tags AS (SELECT coalesce(t.tag, 'null') AS hashtag FROM firsts, unnest(hashtags) AS t(tag)
               WHERE tweet_id NOT IN (SELECT tweet_id FROM flat_tweets))
SELECT hashtag, count(*) AS n FROM (SELECT * FROM stored_tags UNION ALL SELECT * FROM new_tags)
GROUP BY 1
"""

_RECURSIVE_PARSE_SQL = ARCHIVE_PARSE_SQL.replace("WITH valid AS", "WITH RECURSIVE valid AS", 1)

HASHTAG_COMPONENTS_SQL = _RECURSIVE_PARSE_SQL + """
, sets AS (
  SELECT row_number() OVER () AS rid,
         list_distinct(list_transform(hashtags, lambda t: coalesce(t, 'null'))) AS tags
  FROM recs WHERE has_user),
  tag_rows AS (SELECT rid, unnest(tags) AS tag FROM sets),
  edges AS (SELECT DISTINCT a.tag AS src, b.tag AS dst
            FROM tag_rows a JOIN tag_rows b ON a.rid = b.rid AND a.tag <> b.tag),
  vertices AS (SELECT DISTINCT hashtag AS v FROM occ),
  reach(v, c) AS (
    SELECT v, v FROM vertices
    UNION
    SELECT e.dst, r.c FROM reach r JOIN edges e ON e.src = r.v)
SELECT v AS hashtag, min(c) AS component FROM reach GROUP BY v
"""

MENTION_COMPONENTS_SQL = _RECURSIVE_PARSE_SQL + """
, authored AS (SELECT screen_name, sound FROM recs WHERE has_user AND screen_name IS NOT NULL),
  ment AS (SELECT a.screen_name AS src, m.x ->> '$.screen_name' AS dst
           FROM authored a, unnest(json_extract(a.sound, '$.entities.user_mentions[*]')) AS m(x)),
  edges0 AS (SELECT src, dst FROM ment WHERE dst IS NOT NULL AND src <> dst),
  edges AS (SELECT src, dst FROM edges0 UNION SELECT dst, src FROM edges0),
  vertices AS (SELECT screen_name AS v FROM authored UNION SELECT dst FROM ment WHERE dst IS NOT NULL),
  reach(v, c) AS (
    SELECT v, v FROM vertices
    UNION
    SELECT e.dst, r.c FROM reach r JOIN edges e ON e.src = r.v)
SELECT v AS screen_name, min(c) AS component FROM reach GROUP BY v
"""
