-- Working tables of the study, parsed from the raw views rating_lines,
-- movie_payloads and movie_list.  Each query file continues this WITH list.
WITH
line_parts AS (
  SELECT line, arrived_at, len(f) AS nf,
         regexp_replace(f[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS u,
         regexp_replace(f[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS m,
         regexp_replace(f[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS rt,
         regexp_replace(f[4], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS e
  FROM (SELECT line, arrived_at,
               string_split(regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '::') AS f
        FROM rating_lines)
),
line_checks AS (
  SELECT *, coalesce(nf = 4 AND length(u) > 0
                     AND regexp_full_match(m, '[0-9]+')
                     AND regexp_full_match(rt, '[0-9]+') AND TRY_CAST(rt AS INTEGER) BETWEEN 0 AND 10
                     AND regexp_full_match(e, '[0-9]+') AND TRY_CAST(e AS BIGINT) <= 9223372036854,
                     false) AS ok
  FROM line_parts
),
r_full AS (
  SELECT DISTINCT u AS user_id, 'tt' || m AS movie_id, CAST(rt AS INTEGER) AS rating,
         to_timestamp(CAST(e AS BIGINT)) AS rated_at,
         CAST(year(make_timestamp(CAST(e AS BIGINT) * 1000000)) AS INTEGER) AS rating_year,
         CAST(make_timestamp(CAST(e AS BIGINT) * 1000000) AS DATE) AS rated_on
  FROM line_checks WHERE ok
),
r AS (SELECT user_id, movie_id, rating, rated_at, rating_year FROM r_full),
pay AS (
  SELECT requested_id, fetched_at, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
  FROM movie_payloads
),
pay_fields AS (
  SELECT requested_id, fetched_at, payload, obj,
         obj ->> '$.imdbID' AS imdb_id, obj ->> '$.Response' AS response,
         obj ->> '$.Title' AS title_raw, obj ->> '$.Year' AS year_raw,
         obj ->> '$.Released' AS released_raw, obj ->> '$.Genre' AS genre_raw,
         obj ->> '$.Country' AS country_raw, obj ->> '$.imdbRating' AS rating_raw,
         obj ->> '$.imdbVotes' AS votes_raw, obj ->> '$.BoxOffice' AS gross_raw
  FROM pay
),
valid_pay AS (
  SELECT * FROM pay_fields
  WHERE obj IS NOT NULL AND response = 'True' AND length(imdb_id) > 0
),
newest_pay AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY fetched_at DESC, requested_id DESC) AS rn
    FROM valid_pay)
  WHERE rn = 1
),
known_pay AS (
  SELECT *,
    CASE WHEN regexp_replace(genre_raw, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') <> 'N/A' THEN genre_raw END AS genre_k,
    CASE WHEN regexp_replace(country_raw, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') <> 'N/A' THEN country_raw END AS country_k,
    CASE WHEN regexp_replace(rating_raw, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') <> 'N/A' THEN rating_raw END AS rating_k,
    CASE WHEN regexp_replace(votes_raw, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') <> 'N/A' THEN votes_raw END AS votes_k,
    CASE WHEN regexp_replace(gross_raw, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') <> 'N/A' THEN gross_raw END AS gross_k,
    CASE WHEN regexp_replace(released_raw, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') <> 'N/A' THEN released_raw END AS released_k,
    regexp_replace(year_raw, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS year_t
  FROM newest_pay
),
c_all AS (
  SELECT imdb_id AS movie_id,
         title_raw AS title,
         regexp_replace(split_part(genre_k, ',', 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS genre,
         TRY_CAST(regexp_replace(rating_k, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(3,1)) AS catalog_rating,
         CASE WHEN regexp_full_match(year_t, '[0-9]{4}') THEN CAST(year_t AS INTEGER) END AS movie_year,
         regexp_replace(country_k, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS country,
         TRY_CAST(replace(regexp_replace(votes_k, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), ',', '') AS BIGINT) AS catalog_votes,
         TRY_CAST(regexp_replace(regexp_replace(gross_k, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[$,]', '', 'g') AS DECIMAL(18,2)) AS box_office,
         CAST(try_strptime(regexp_replace(released_k, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '%d %b %Y') AS DATE) AS released_on,
         fetched_at,
         genre_raw, country_raw, rating_raw, votes_raw, gross_raw, year_raw,
         -- regexp_extract turns NULL into empty text
         CASE WHEN genre_raw IS NOT NULL THEN regexp_extract(genre_raw, '^([A-Za-z0-9_]*)', 1) END AS genre_compat
  FROM known_pay
),
c_full AS (SELECT * FROM c_all WHERE released_on IS NOT NULL),
c AS (
  SELECT movie_id, title, genre, catalog_rating, movie_year, country, catalog_votes,
         box_office, released_on, fetched_at
  FROM c_full
),
j AS (
  SELECT r_full.user_id, r_full.movie_id, r_full.rating, r_full.rated_at, r_full.rating_year,
         r_full.rated_on, c.title, c.genre, c.catalog_rating, c.movie_year, c.country,
         c.catalog_votes, c.box_office, c.released_on
  FROM r_full JOIN c ON r_full.movie_id = c.movie_id
),
l AS (
  SELECT user_id, movie_id, rating, rated_at, rating_year, title, genre, catalog_rating,
         movie_year, country, catalog_votes, box_office, released_on,
         CAST(date_diff('day', released_on, rated_on) AS INTEGER) AS lag_days
  FROM j WHERE movie_year >= 2013
),
ids AS (
  SELECT DISTINCT 'tt' || regexp_replace(movie_id, '^[ \t\n\x0B\f\r'']+|[ \t\n\x0B\f\r'']+$', '', 'g') AS movie_id
  FROM movie_list
)
