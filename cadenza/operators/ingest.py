"""Catalog ingestion: turn landed service payloads into staged tracks, one shape for all services.

A staged track is (source_id, source_song_id, title, composer_name, performers, recorded_date,
date_precision). Spotify is the only service whose credits carry a composer: with two or more artists
the first composes and the rest perform. Deezer credits are one string naming several performers;
last.fm lists one artist per track; tidal lists every performer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import cut_lineage
from cadenza.sources.payloads import DEEZER, LASTFM, SPOTIFY, TIDAL, latest_per_key, parse_body, parsed, usable

STAGED_COLUMNS = ["source_id", "source_song_id", "title", "composer_name", "performers", "recorded_date",
                  "date_precision"]

# Separators inside one Deezer credit string: comma-space, " and ", or a slash.
DEEZER_CREDIT_SEPARATORS = ", | and |/"
SPOTIFY_ARTIST_SEPARATOR = "/"
PLAYLIST_KEYWORD = "classical"


# --------------------------------------------------------------------------------- column helpers
def split_artist_names(artists: Column) -> Column:
    """Artist names split on '/', flattened in order, exact repeats dropped keeping the first; no trimming."""
    named = F.filter(artists, lambda a: a["name"].isNotNull())
    pieces = F.transform(named, lambda a: F.split(a["name"], SPOTIFY_ARTIST_SEPARATOR, -1))
    return F.coalesce(F.array_distinct(F.flatten(pieces)), F.array().cast("array<string>"))


def composer_of(names: Column) -> Column:
    return F.when(F.size(names) >= 2, F.get(names, 0))


def performers_of(names: Column) -> Column:
    return F.when(F.size(names) >= 2, F.slice(names, 2, F.size(names) - 1)).otherwise(names)


def split_credit(credit: Column) -> Column:
    """One Deezer credit string split at every ', ', ' and ' or '/', exact repeats dropped."""
    return F.array_distinct(F.split(credit, DEEZER_CREDIT_SEPARATORS, -1))


def parse_release_date(value: Column, precision: Column) -> Column:
    """Date of a year ('1987'), month ('1987-06') or day release; null when missing or malformed."""
    return (
        F.when((precision == "year") & value.rlike("^[0-9]{4}$"), F.try_to_date(value, "yyyy"))
        .when((precision == "month") & value.rlike("^[0-9]{4}-[0-9]{2}$"), F.try_to_date(value, "yyyy-MM"))
        .when((precision == "day") & value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(value, "yyyy-MM-dd"))
    )


def parse_day(value: Column) -> Column:
    """A full 'yyyy-MM-dd' date keeping its four-digit year; null for impossible dates like 0000-00-00."""
    return F.when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(value, "yyyy-MM-dd"))


def _staged(source_id: int, song_id: Column, title: Column, composer: Column, performers: Column,
            recorded: Column, precision: Column) -> list[Column]:
    return [F.lit(source_id).cast("long").alias("source_id"), song_id.cast("string").alias("source_song_id"),
            title.alias("title"), composer.cast("string").alias("composer_name"),
            performers.cast("array<string>").alias("performers"), recorded.cast("date").alias("recorded_date"),
            precision.cast("string").alias("date_precision")]


# ---------------------------------------------------------------------------------------- Spotify
def playlist_filter(landed: DataFrame, keyword: str = PLAYLIST_KEYWORD) -> DataFrame:
    """Listed playlists whose lower-cased name contains ``keyword``: position, uri, name."""
    pages = usable(parsed(landed.distinct(), SPOTIFY, "user_playlists"))
    items = pages.select(F.col("doc.offset").alias("_offset"), F.posexplode("doc.items").alias("_i", "_item"))
    return items.filter(F.lower(F.col("_item.name")).contains(keyword)).select(
        (F.col("_offset") + F.col("_i") + 1).alias("position"), F.col("_item.uri").alias("uri"),
        F.col("_item.name").alias("name"))


def playlist_track_ids(landed: DataFrame, playlists: DataFrame) -> DataFrame:
    """Distinct non-null track ids on the item pages of the chosen playlists."""
    chosen = playlists.select(F.col("uri").alias("_playlist")).distinct()
    pages = usable(parsed(landed.distinct(), SPOTIFY, "playlist_items")).withColumn(
        "_playlist", F.substring_index("request_key", "?", 1))
    return (
        pages.join(chosen, "_playlist", "left_semi")
        .select(F.explode("doc.items").alias("_item"))
        .select(F.col("_item.track.id").alias("track_id"))
        .filter(F.col("track_id").isNotNull())
        .distinct()
    )


def _spotify_track_rows(landed: DataFrame) -> DataFrame:
    """Usable Spotify track lookups (repeats included; callers keep one per id)."""
    return parsed(landed, SPOTIFY, "track").filter(F.col("problem").isNull())


def _parsable(df: DataFrame) -> DataFrame:
    """Rows whose body is a JSON object, error bodies included."""
    return df.filter(F.col("problem").isNull() | (F.col("problem") != "unparsable"))


def _once_per_landed_row(rows: DataFrame, *cols: Column | str) -> DataFrame:
    """Project ``cols`` and keep one result per distinct landed row, deduplicating on the key columns and
    the body's hash so that only the small projected columns are shuffled."""
    keyed = rows.select("request_key", "fetched_at", F.sha2("body", 256).alias("_body_sha"), *cols)
    return keyed.dropDuplicates(["request_key", "fetched_at", "_body_sha"]).drop("_body_sha")


def artist_split(landed: DataFrame) -> DataFrame:
    """Per distinct Spotify track row whose body carries an artists list: the split artist names."""
    rows = _parsable(parsed(landed, SPOTIFY, "track")).filter(F.col("doc.artists").isNotNull())
    return _once_per_landed_row(rows, split_artist_names(F.col("doc.artists")).alias("names"))


def credit_roles(landed: DataFrame) -> DataFrame:
    names = F.col("names")
    return artist_split(landed).select(
        "request_key", "fetched_at", composer_of(names).alias("composer_name"),
        performers_of(names).alias("performers"), (F.size(names) == 0).alias("rejected"))


def release_date_parse(landed: DataFrame) -> DataFrame:
    """Per distinct Spotify track row whose body parses: the release date at its precision."""
    value, precision = F.col("doc.album.release_date"), F.col("doc.album.release_date_precision")
    return _once_per_landed_row(
        _parsable(parsed(landed, SPOTIFY, "track")), value.alias("release_date"), precision.alias("precision"),
        parse_release_date(value, precision).alias("recorded_date"))


def spotify_staging(landed: DataFrame, keyword: str = PLAYLIST_KEYWORD, checkpoint: bool = False) -> tuple[DataFrame, DataFrame]:
    """(staged, rejects): one staged track per chosen id with a usable lookup; tracks without artists
    go to rejects with reason 'no_artists'. With ``checkpoint`` the lookups are found once for both."""
    ids = playlist_track_ids(landed, playlist_filter(landed, keyword))
    # Keep only lookups of chosen tracks before picking the latest one per track.
    wanted = _spotify_track_rows(landed).join(
        ids.withColumnRenamed("track_id", "request_key"), "request_key", "left_semi")
    found = latest_per_key(wanted, SPOTIFY, "track")
    if checkpoint:
        found = cut_lineage(found.drop("doc")).withColumn("doc", parse_body(SPOTIFY, "track"))
    names = split_artist_names(F.col("doc.artists"))
    with_names = found.withColumn("_names", names)
    staged = with_names.filter(F.size("_names") > 0).select(*_staged(
        SPOTIFY, F.col("request_key"), F.col("doc.name"), composer_of(F.col("_names")), performers_of(F.col("_names")),
        parse_release_date(F.col("doc.album.release_date"), F.col("doc.album.release_date_precision")),
        F.col("doc.album.release_date_precision")))
    rejects = with_names.filter(F.size("_names") == 0).select(
        F.lit(SPOTIFY).cast("long").alias("source_id"), F.col("request_key").alias("source_song_id"),
        F.lit("no_artists").alias("reason"), "fetched_at", "body")
    return staged, rejects


def spotify_tracks(landed: DataFrame) -> DataFrame:
    return spotify_staging(landed)[0]


# ----------------------------------------------------------------------------------------- Deezer
def deezer_chart_tracks(landed: DataFrame) -> DataFrame:
    """Track ids of the latest chart (album_id null) plus each track of its charted albums, repeats kept."""
    chart = usable(parsed(landed, DEEZER, "chart")).withColumn("_one", F.lit(1))
    latest = latest_per_key(chart, DEEZER, "chart", "_one")
    chart_tracks = latest.select(F.explode("doc.tracks.data").alias("_t")).select(
        F.col("_t.id").alias("track_id"), F.lit(None).cast("long").alias("album_id"))
    album_ids = latest.select(F.explode("doc.albums.data").alias("_a")).select(F.col("_a.id").alias("album_id"))
    albums = latest_per_key(usable(parsed(landed, DEEZER, "album")), DEEZER, "album")
    album_tracks = (
        album_ids.join(albums, F.col("album_id").cast("string") == albums["request_key"])
        .select("album_id", F.explode("doc.tracks.data").alias("_t"))
        .select(F.col("_t.id").alias("track_id"), "album_id")
    )
    return chart_tracks.unionByName(album_tracks)


def _deezer_track_rows(landed: DataFrame) -> DataFrame:
    """Usable Deezer track lookups (repeats included; callers keep one per id)."""
    return parsed(landed, DEEZER, "track").filter(F.col("problem").isNull())


def performer_split(landed: DataFrame) -> DataFrame:
    """Per distinct Deezer track row with a credit: the credit and its performer names."""
    parses = F.col("problem").isNull() | (F.col("problem") != "unparsable")
    rows = parsed(landed, DEEZER, "track").filter(parses & F.col("doc.artist.name").isNotNull())
    credit = F.col("doc.artist.name")
    return _once_per_landed_row(rows, credit.alias("credit"), split_credit(credit).alias("names"))


def deezer_tracks(landed: DataFrame) -> DataFrame:
    """One staged track per chart or album occurrence whose track lookup is usable."""
    ids = deezer_chart_tracks(landed).select(F.col("track_id").cast("string").alias("request_key"))
    # Keep only lookups of listed tracks before picking the latest one per track.
    lookups = latest_per_key(_deezer_track_rows(landed).join(
        ids.distinct(), "request_key", "left_semi"), DEEZER, "track")
    credit = F.col("doc.artist.name")
    return ids.join(lookups, "request_key").select(*_staged(
        DEEZER, F.col("request_key"), F.col("doc.title"), F.lit(None),
        F.coalesce(split_credit(credit), F.array().cast("array<string>")),
        parse_day(F.col("doc.release_date")), F.lit("day")))


# ---------------------------------------------------------------------------------------- last.fm
def lastfm_tracks(landed: DataFrame) -> DataFrame:
    """Every entry with a non-empty mbid on every tag page: one performer, no composer or date."""
    pages = usable(parsed(landed.distinct(), LASTFM, "tag_page"))
    entries = pages.select(F.explode("doc.tracks.track").alias("_t"))
    mbid = F.col("_t.mbid")
    return entries.filter(mbid.isNotNull() & (mbid != "")).select(*_staged(
        LASTFM, mbid, F.col("_t.name"), F.lit(None), F.array(F.col("_t.artist.name")), F.lit(None), F.lit(None)))


# ------------------------------------------------------------------------------------------ tidal
def tidal_tracks(landed: DataFrame) -> DataFrame:
    """Every item of every distinct playlist body: all artists perform, album date, no composer."""
    pages = usable(parsed(landed.distinct(), TIDAL, "playlist_tracks"))
    items = pages.select(F.explode("doc.items").alias("_t"))
    performers = F.coalesce(F.transform(F.col("_t.artists"), lambda a: a["name"]), F.array().cast("array<string>"))
    return items.select(*_staged(
        TIDAL, F.col("_t.id"), F.col("_t.name"), F.lit(None), performers,
        parse_day(F.col("_t.album.release_date")), F.lit("day")))


def staged_tracks(landed: DataFrame, checkpoint: bool = False) -> tuple[DataFrame, DataFrame]:
    """(staged, rejects) over all four services. With ``checkpoint`` the payloads are parsed once, however often both are read."""
    spotify, rejects = spotify_staging(landed, checkpoint=checkpoint)
    staged = spotify.unionByName(deezer_tracks(landed)).unionByName(lastfm_tracks(landed)).unionByName(tidal_tracks(landed))
    return cut_lineage(staged) if checkpoint else staged, rejects


def ingest_counts(staged: DataFrame, rejects: DataFrame) -> DataFrame:
    """Staged and rejected tracks per service."""
    spark = staged.sparkSession
    services = spark.createDataFrame([(s,) for s in (DEEZER, SPOTIFY, LASTFM, TIDAL)], "source_id long")
    s = staged.groupBy("source_id").agg(F.count(F.lit(1)).alias("staged"))
    r = rejects.groupBy("source_id").agg(F.count(F.lit(1)).alias("rejected"))
    return services.join(s, "source_id", "left").join(r, "source_id", "left").select(
        "source_id", F.coalesce("staged", F.lit(0)).alias("staged"), F.coalesce("rejected", F.lit(0)).alias("rejected"))


# Reference SQL (DuckDB), stated with DuckDB's own JSON functions.
_USABLE = """json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
  AND json_extract(body, '$.error') IS NULL AND json_extract(body, '$.status') IS NULL"""

PLAYLIST_FILTER_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM landed_payload WHERE source_id = 2 AND kind = 'user_playlists'),
j AS (SELECT CAST(json_extract(body, '$.offset') AS BIGINT) AS off,
             from_json(json_extract(body, '$.items'), '[{{"uri": "VARCHAR", "name": "VARCHAR"}}]') AS items
      FROM p WHERE {_USABLE}),
e AS (SELECT off, items, unnest(range(len(items))) AS i FROM j)
SELECT off + i + 1 AS position, items[i + 1].uri AS uri, items[i + 1].name AS name
FROM e WHERE contains(lower(items[i + 1].name), 'classical')
"""

PLAYLIST_TRACK_IDS_SQL = f"""
WITH chosen AS ({PLAYLIST_FILTER_SQL}),
p AS (SELECT DISTINCT * FROM landed_payload WHERE source_id = 2 AND kind = 'playlist_items'),
items AS (SELECT unnest(from_json(json_extract(body, '$.items'), '[{{"track": {{"id": "VARCHAR"}}}}]')) AS it
          FROM p WHERE {_USABLE} AND split_part(request_key, '?', 1) IN (SELECT uri FROM chosen))
SELECT DISTINCT it.track.id AS track_id FROM items WHERE it.track.id IS NOT NULL
"""

LASTFM_TRACKS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM landed_payload WHERE source_id = 3 AND kind = 'tag_page'),
t AS (SELECT unnest(from_json(json_extract(body, '$.tracks.track'),
                              '[{{"name": "VARCHAR", "mbid": "VARCHAR", "artist": {{"name": "VARCHAR"}}}}]')) AS tr
      FROM p WHERE {_USABLE})
SELECT CAST(3 AS BIGINT) AS source_id, tr.mbid AS source_song_id, tr.name AS title, CAST(NULL AS VARCHAR) AS composer_name,
       [tr.artist.name] AS performers, CAST(NULL AS DATE) AS recorded_date, CAST(NULL AS VARCHAR) AS date_precision
FROM t WHERE tr.mbid IS NOT NULL AND tr.mbid <> ''
"""

TIDAL_TRACKS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM landed_payload WHERE source_id = 4 AND kind = 'playlist_tracks'),
t AS (SELECT unnest(from_json(json_extract(body, '$.items'),
        '[{{"id": "BIGINT", "name": "VARCHAR", "artists": [{{"name": "VARCHAR"}}], "album": {{"release_date": "VARCHAR"}}}}]')) AS it
      FROM p WHERE {_USABLE})
SELECT CAST(4 AS BIGINT) AS source_id, CAST(it.id AS VARCHAR) AS source_song_id, it.name AS title,
       CAST(NULL AS VARCHAR) AS composer_name, coalesce(list_transform(it.artists, lambda a: a.name), []) AS performers,
       CASE WHEN regexp_full_match(it.album.release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(it.album.release_date AS DATE) END AS recorded_date,
       'day' AS date_precision
FROM t
"""

_OBJECT = "json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'"
_DATE_AT_PRECISION = """CASE
    WHEN {p} = 'year' AND regexp_full_match({d}, '[0-9]{{4}}') THEN TRY_CAST({d} || '-01-01' AS DATE)
    WHEN {p} = 'month' AND regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}') THEN TRY_CAST({d} || '-01' AS DATE)
    WHEN {p} = 'day' AND regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({d} AS DATE) END"""
_ORDERED_DISTINCT = "list_filter({l}, lambda x, i: list_position({l}, x) = i)"
_SPLIT_ARTISTS = ("coalesce(flatten(list_transform(list_filter(artists, lambda a: a.name IS NOT NULL), "
                  "lambda a: string_split(a.name, '/'))), [])")

RELEASE_DATE_PARSE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM landed_payload WHERE source_id = 2 AND kind = 'track'),
j AS (SELECT request_key, fetched_at, json_extract_string(body, '$.album.release_date') AS release_date,
             json_extract_string(body, '$.album.release_date_precision') AS precision
      FROM p WHERE {_OBJECT})
SELECT request_key, fetched_at, release_date, precision,
       {_DATE_AT_PRECISION.format(p='precision', d='release_date')} AS recorded_date
FROM j
"""

ARTIST_SPLIT_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM landed_payload WHERE source_id = 2 AND kind = 'track'),
j AS (SELECT request_key, fetched_at, from_json(json_extract(body, '$.artists'), '[{{"name": "VARCHAR"}}]') AS artists
      FROM p WHERE {_OBJECT}),
f AS (SELECT request_key, fetched_at, {_SPLIT_ARTISTS} AS pieces FROM j WHERE artists IS NOT NULL)
SELECT request_key, fetched_at, {_ORDERED_DISTINCT.format(l='pieces')} AS names FROM f
"""

CREDIT_ROLES_SQL = f"""
SELECT request_key, fetched_at, CASE WHEN len(names) >= 2 THEN names[1] END AS composer_name,
       CASE WHEN len(names) >= 2 THEN names[2:] ELSE names END AS performers, len(names) = 0 AS rejected
FROM ({ARTIST_SPLIT_SQL})
"""

PERFORMER_SPLIT_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM landed_payload WHERE source_id = 1 AND kind = 'track'),
j AS (SELECT request_key, fetched_at, json_extract_string(body, '$.artist.name') AS credit
      FROM p WHERE {_USABLE}),
s AS (SELECT *, regexp_split_to_array(credit, ', | and |/') AS pieces FROM j WHERE credit IS NOT NULL)
SELECT request_key, fetched_at, credit, {_ORDERED_DISTINCT.format(l='pieces')} AS names FROM s
"""

_LATEST = """(SELECT request_key, body FROM (SELECT DISTINCT * FROM landed_payload
               WHERE source_id = {s} AND kind = '{k}') x WHERE {usable}
             QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, body) = 1)"""

DEEZER_CHART_TRACKS_SQL = f"""
WITH chart AS (SELECT body FROM (SELECT DISTINCT * FROM landed_payload WHERE source_id = 1 AND kind = 'chart') c
               WHERE {_USABLE} ORDER BY fetched_at DESC, body LIMIT 1),
chart_tracks AS (SELECT u.id AS track_id, CAST(NULL AS BIGINT) AS album_id FROM (
    SELECT unnest(from_json(json_extract(body, '$.tracks.data'), '[{{"id": "BIGINT"}}]')) AS u FROM chart)),
album_ids AS (SELECT u.id AS album_id FROM (
    SELECT unnest(from_json(json_extract(body, '$.albums.data'), '[{{"id": "BIGINT"}}]')) AS u FROM chart)),
albums AS {_LATEST.format(s=1, k='album', usable=_USABLE)},
album_tracks AS (SELECT u.id AS track_id, album_id FROM (
    SELECT unnest(from_json(json_extract(al.body, '$.tracks.data'), '[{{"id": "BIGINT"}}]')) AS u, a.album_id
    FROM album_ids a JOIN albums al ON al.request_key = CAST(a.album_id AS VARCHAR)))
SELECT track_id, album_id FROM chart_tracks UNION ALL SELECT track_id, album_id FROM album_tracks
"""

DEEZER_TRACKS_SQL = f"""
WITH ids AS ({DEEZER_CHART_TRACKS_SQL}),
lt AS {_LATEST.format(s=1, k='track', usable=_USABLE)},
x AS (SELECT CAST(ids.track_id AS VARCHAR) AS source_song_id, json_extract_string(lt.body, '$.title') AS title,
             regexp_split_to_array(json_extract_string(lt.body, '$.artist.name'), ', | and |/') AS pieces,
             json_extract_string(lt.body, '$.release_date') AS rd
      FROM ids JOIN lt ON lt.request_key = CAST(ids.track_id AS VARCHAR))
SELECT CAST(1 AS BIGINT) AS source_id, source_song_id, title, CAST(NULL AS VARCHAR) AS composer_name,
       coalesce({_ORDERED_DISTINCT.format(l='pieces')}, []) AS performers,
       CASE WHEN regexp_full_match(rd, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(rd AS DATE) END AS recorded_date,
       'day' AS date_precision
FROM x
"""

_SPOTIFY_NAMES_SQL = f"""
WITH ids AS ({PLAYLIST_TRACK_IDS_SQL}),
lt AS {_LATEST.format(s=2, k='track', usable=_USABLE)},
j AS (SELECT request_key AS source_song_id, json_extract_string(body, '$.name') AS title,
             from_json(json_extract(body, '$.artists'), '[{{"name": "VARCHAR"}}]') AS artists,
             json_extract_string(body, '$.album.release_date') AS rd,
             json_extract_string(body, '$.album.release_date_precision') AS p
      FROM lt WHERE request_key IN (SELECT track_id FROM ids)),
f AS (SELECT *, {_SPLIT_ARTISTS} AS pieces FROM j),
n AS (SELECT *, {_ORDERED_DISTINCT.format(l='pieces')} AS names FROM f)
"""

SPOTIFY_TRACKS_SQL = _SPOTIFY_NAMES_SQL + f"""
SELECT CAST(2 AS BIGINT) AS source_id, source_song_id, title,
       CASE WHEN len(names) >= 2 THEN names[1] END AS composer_name,
       CASE WHEN len(names) >= 2 THEN names[2:] ELSE names END AS performers,
       {_DATE_AT_PRECISION.format(p='p', d='rd')} AS recorded_date, p AS date_precision
FROM n WHERE len(names) > 0
"""

CATALOG_INGEST_ALL_SQL = f"""
WITH staged AS (
  SELECT source_id FROM ({SPOTIFY_TRACKS_SQL}) UNION ALL SELECT source_id FROM ({DEEZER_TRACKS_SQL})
  UNION ALL SELECT source_id FROM ({LASTFM_TRACKS_SQL}) UNION ALL SELECT source_id FROM ({TIDAL_TRACKS_SQL})),
rejected AS ({_SPOTIFY_NAMES_SQL} SELECT CAST(2 AS BIGINT) AS source_id FROM n WHERE len(names) = 0)
SELECT s.source_id,
       (SELECT count(*) FROM staged WHERE staged.source_id = s.source_id) AS staged,
       (SELECT count(*) FROM rejected WHERE rejected.source_id = s.source_id) AS rejected
FROM (VALUES (CAST(1 AS BIGINT)), (2), (3), (4)) s(source_id)
"""

_NAME_KEY = "lower(strip_accents(nfc_normalize(translate({c}, 'ØøŁłĐđ', 'OoLlDd'))))"

PERFORMER_GET_OR_CREATE_SQL = f"""
WITH names AS (SELECT DISTINCT unnest(performers) AS performer_name FROM ({DEEZER_TRACKS_SQL})),
k AS (SELECT performer_name, {_NAME_KEY.format(c='performer_name')} AS k FROM names WHERE performer_name IS NOT NULL),
ex AS (SELECT {_NAME_KEY.format(c='performer_name')} AS k, min(performer_id) AS pid FROM performer GROUP BY 1),
m AS (SELECT k.performer_name, k.k, ex.pid FROM k LEFT JOIN ex ON ex.k = k.k),
g AS (SELECT k, min(performer_name) AS spelling FROM m WHERE pid IS NULL GROUP BY k),
n AS (SELECT k, (SELECT max(performer_id) FROM performer) + row_number() OVER (ORDER BY spelling) AS nid FROM g)
SELECT m.performer_name, coalesce(m.pid, n.nid) AS performer_id, m.pid IS NULL AS is_new
FROM m LEFT JOIN n ON n.k = m.k
"""

RECORDING_GET_OR_CREATE_SQL = """
WITH req AS (SELECT DISTINCT song_id, recorded_date FROM recording),
ex AS (SELECT song_id, recorded_date, min(recording_id) AS rid FROM recording WHERE recorded_date IS NOT NULL
       GROUP BY song_id, recorded_date),
m AS (SELECT req.song_id, req.recorded_date, ex.rid FROM req
      LEFT JOIN ex ON ex.song_id = req.song_id AND ex.recorded_date = req.recorded_date),
n AS (SELECT song_id, recorded_date, (SELECT max(recording_id) FROM recording)
             + row_number() OVER (ORDER BY song_id, recorded_date NULLS FIRST) AS nid FROM m WHERE rid IS NULL)
SELECT m.song_id, m.recorded_date, coalesce(m.rid, n.nid) AS recording_id, m.rid IS NULL AS is_new
FROM m LEFT JOIN n ON n.song_id = m.song_id AND n.recorded_date IS NOT DISTINCT FROM m.recorded_date
"""

# The shred stated directly: staged rows numbered in column order; new songs, recordings and composers
# follow that order; Deezer names reuse or share ids as in PERFORMER_GET_OR_CREATE_SQL; every other
# credited name gets the next id after those, in (row, position) order.
CATALOG_SHRED_SQL = f"""
WITH staged AS (
  SELECT * FROM ({SPOTIFY_TRACKS_SQL}) UNION ALL SELECT * FROM ({DEEZER_TRACKS_SQL})
  UNION ALL SELECT * FROM ({LASTFM_TRACKS_SQL}) UNION ALL SELECT * FROM ({TIDAL_TRACKS_SQL})),
numbered AS (SELECT *, row_number() OVER (ORDER BY source_id NULLS FIRST, source_song_id NULLS FIRST,
                title NULLS FIRST, composer_name NULLS FIRST, performers NULLS FIRST, recorded_date NULLS FIRST,
                date_precision NULLS FIRST) AS rn FROM staged),
composers AS (SELECT rn, (SELECT max(composer_id) FROM composer) + row_number() OVER (ORDER BY rn) AS composer_id
              FROM numbered WHERE composer_name IS NOT NULL),
credits AS (SELECT rn, source_id, unnest(performers) AS performer_name, unnest(range(1, len(performers) + 1)) AS pos
            FROM numbered),
deezer_ids AS ({PERFORMER_GET_OR_CREATE_SQL}),
new_deezer AS (SELECT count(DISTINCT performer_id) AS n FROM deezer_ids WHERE is_new),
others AS (SELECT rn, pos, (SELECT max(performer_id) FROM performer) + (SELECT n FROM new_deezer)
                           + row_number() OVER (ORDER BY rn, pos) AS performer_id
           FROM credits WHERE source_id <> 1),
credited AS (SELECT c.rn, c.pos, d.performer_id FROM credits c JOIN deezer_ids d ON d.performer_name = c.performer_name
             WHERE c.source_id = 1
             UNION ALL SELECT rn, pos, performer_id FROM others),
ids AS (SELECT rn, list(performer_id ORDER BY pos) AS performer_ids FROM credited GROUP BY rn)
SELECT n.source_id, n.source_song_id, n.title, n.composer_name, n.performers, n.recorded_date,
       (SELECT max(song_id) FROM song) + n.rn AS song_id, (SELECT max(recording_id) FROM recording) + n.rn AS recording_id,
       c.composer_id, coalesce(i.performer_ids, []) AS performer_ids
FROM numbered n LEFT JOIN composers c ON c.rn = n.rn LEFT JOIN ids i ON i.rn = n.rn
"""
