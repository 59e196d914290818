"""Explicit schemas for all record types. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def concat_schemas(first: StructType, second: StructType) -> StructType:
    """Concatenate the fields of two schemas."""
    return StructType(first.fields + second.fields)


def extend_schema(base: StructType, **fields: DataType) -> StructType:
    """Return a copy of a schema with the given fields appended."""
    return concat_schemas(base, record(**fields))


BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Valid values of a post's ``type`` column.
SELF = "self"
QUESTION = "question"
LINK = "link"
MEDIA = "extMedia"
POST_TYPES = (SELF, QUESTION, LINK, MEDIA)

SUBMISSION = record(
    permalink=STRING,
    fetched_at=TIMESTAMP,
    title=STRING,
    subreddit_name_prefixed=STRING,
    author=record(name=STRING),
    ups=LONG,
    created=DOUBLE,
    num_comments=LONG,
    pinned=BOOLEAN,
    is_self=BOOLEAN,
    selftext=STRING,
    url=STRING,
    media=STRING,
    preview=record(images=ArrayType(record(source=record(url=STRING)))),
)

# ``date_iso`` holds epoch seconds, despite its name.
POST = record(
    date_iso=LONG,
    author=STRING,
    type=STRING,
    title=STRING,
    subreddit=STRING,
    content=STRING,
    link=STRING,
    num_comments=LONG,
    upvotes=LONG,
    id=STRING,
)
POST_COLUMNS = tuple(POST.fieldNames())
POST_NUMERIC_COLUMNS = tuple(field.name for field in POST if field.dataType == LONG)
POST_STRING_COLUMNS = tuple(field.name for field in POST if field.dataType == STRING)

# Composite key: crossposts share an id, so an id is unique only within a community.
POST_KEY = ("subreddit", "id")

LABEL = record(
    id=STRING, subreddit=STRING, description=STRING, score=DOUBLE, topicality=DOUBLE
)
LABEL_COLUMNS = tuple(LABEL.fieldNames())

COMMUNITY = record(community=STRING, crawl_images=BOOLEAN)
FILE_LINE = record(file_name=STRING, line_no=LONG, line_text=STRING)
WHOLE_FILE = record(file_name=STRING, file_text=STRING)
STORED_OBJECT = record(file_path=STRING, modified_at=TIMESTAMP, body=BINARY)
DELIVERY = record(message_id=LONG, published_at=TIMESTAMP, payload=STRING)
URL_RESPONSE = record(url=STRING, http_status=INT, content_type=STRING, body=BINARY)
MODEL_ROW = record(
    model_name=STRING,
    label_no=INT,
    description=STRING,
    bias=DOUBLE,
    weights=ArrayType(DOUBLE),
)
