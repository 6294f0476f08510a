"""Schemas for the feed and the tables collected from it. Column order matches the field order in raw files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampType()


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _replace_type_with_string(schema: StructType, data_type: DataType) -> StructType:
    """Return the schema with every ``data_type`` field changed to string, including nested fields."""

    def convert_type(field_type: DataType) -> DataType:
        if isinstance(field_type, StructType):
            return _replace_type_with_string(field_type, data_type)
        return _TEXT if field_type == data_type else field_type

    return _struct(**{field.name: convert_type(field.dataType) for field in schema})


TWEETS = _struct(
    id=_ID,
    text=_TEXT,
    created_at=_TEXT,
    in_reply_to_status_id_str=_TEXT,
    in_reply_to_user_id_str=_TEXT,
    in_reply_to_screen_name=_TEXT,
    user_id=_ID,
    place_id=_TEXT,
    quoted_status_id=_ID,
    is_quote_status=_FLAG,
    retweeted_status_id=_ID,
    retweet_count=_INT,
    favorite_count=_INT,
    lang=_TEXT,
)

USERS = _struct(
    id=_ID,
    name=_TEXT,
    screen_name=_TEXT,
    location=_TEXT,
    url=_TEXT,
    description=_TEXT,
    verified=_FLAG,
    followers_count=_INT,
    friends_count=_INT,
    listed_count=_INT,
    favourites_count=_INT,
    statuses_count=_INT,
    created_at=_TEXT,
    utc_offset=_INT,
    time_zone=_TEXT,
    geo_enabled=_FLAG,
    lang=_TEXT,
    profile_image_url_https=_TEXT,
)

PLACES = _struct(
    id=_TEXT,
    name=_TEXT,
    place_type=_TEXT,
    url=_TEXT,
    country=_TEXT,
    country_code=_TEXT,
    full_name=_TEXT,
)

AUTHOR = _struct(
    **{
        field.name: _TIME if field.name == "created_at" else field.dataType
        for field in USERS
    }
)

STATUSES = _struct(
    id=_ID,
    text=_TEXT,
    created_at=_TIME,
    arrival_ts=_TIME,
    in_reply_to_status_id=_ID,
    in_reply_to_user_id=_ID,
    in_reply_to_screen_name=_TEXT,
    author=AUTHOR,
    place=PLACES,
    quoted_status_id=_ID,
    quoted_status=_struct(id=_ID),
    retweeted_status=_struct(id=_ID),
    retweet_count=_INT,
    favorite_count=_INT,
    lang=_TEXT,
)

# Incoming JSON stores timestamps as strings and has no arrival timestamp.
JSON_STATUSES = _replace_type_with_string(
    StructType([field for field in STATUSES if field.name != "arrival_ts"]), _TIME
)

# Lenient scans preserve ids as raw strings.
RAW_TWEETS = _replace_type_with_string(TWEETS, _ID)
RAW_USERS = _replace_type_with_string(USERS, _ID)

PACKED_LINES = _struct(source_file=_TEXT, line=_TEXT)
TWEET_LABELS = _struct(tweet_id=_ID, hostile=_INT)
LEXICON = _struct(term=_TEXT, topic=_TEXT)
