"""Source table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
# Meal timestamps are timezone-naive, so the session time zone cannot shift a meal to another day.
TIMESTAMP = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Merge ``bases``, then ``columns``. A repeated name keeps its position and takes the last type."""
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


MEMBERS_SCHEMA = schema(
    user_id=STRING,
    age=LONG,
    gender=STRING,
    weight_kg=DOUBLE,
    height_cm=DOUBLE,
    goal=STRING,
    activity_level=STRING,
    join_date=STRING,
)
MEMBER_UPDATES_SCHEMA = schema(
    schema(update_id=LONG, user_id=STRING, changed_at=TIMESTAMP, change_type=STRING),
    MEMBERS_SCHEMA,
)

_NUTRIENTS_SCHEMA = schema(
    calories=DOUBLE, protein_g=DOUBLE, carbs_g=DOUBLE, fat_g=DOUBLE
)
FOODLOG_SCHEMA = schema(
    schema(
        log_id=STRING,
        user_id=STRING,
        timestamp=STRING,
        meal_type=STRING,
        food_item=STRING,
    ),
    _NUTRIENTS_SCHEMA,
)
FOODLOG_UPLOADS_SCHEMA = schema(FOODLOG_SCHEMA, upload_date=DATE)
FOOD_CATALOG_SCHEMA = schema(
    schema(food_item=STRING, meal_type=STRING), _NUTRIENTS_SCHEMA
)
CSV_LINES_SCHEMA = schema(file_id=LONG, line_no=LONG, line=STRING)

NUTRIENT_COLUMNS = ("calories", "protein_g", "carbs_g", "fat_g")
MACRO_COLUMNS = NUTRIENT_COLUMNS[1:]
PROFILE_COLUMNS = tuple(MEMBERS_SCHEMA.names[1:])
MEAL_TYPES = ("breakfast", "lunch", "dinner", "snack")

# Deduplication key for submissions. Values are compared as raw strings.
ENTRY_KEY = ("user_id", "timestamp", "food_item")
