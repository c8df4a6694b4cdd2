"""Record layouts of the message streams and files the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The broker envelope: the schema of Spark's Kafka source, also used for landed logs.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A message is named by these three columns.
MESSAGE_ID = ["topic", "partition", "offset"]

# Shop order fields, in schema order, with their types.
ORDER_FIELDS = [
    ("order_id", "int"),
    ("order_product_name", "string"),
    ("order_card_type", "string"),
    ("order_amount", "double"),
    ("order_datetime", "string"),
    ("order_country_name", "string"),
    ("order_city_name", "string"),
    ("order_ecommerce_website_name", "string"),
]
ORDER_NAMES = [n for n, _ in ORDER_FIELDS]
ORDER_DDL = ", ".join(f"{n} {t}" for n, t in ORDER_FIELDS)
ORDER_TEXT_DDL = ", ".join(f"{n} string" for n in ORDER_NAMES)

# Card transactions as the transaction producer writes them.
TRANSACTION_DDL = (
    "transaction_id string, transaction_card_type string, "
    "transaction_amount double, transaction_datetime string"
)

# Drive-cycle telemetry fields, in schema order; the four ints, the rest 32-bit floats.
DRIVE_CYCLE_FIELDS = [
    ("Latitude", "float"),
    ("Longitude", "float"),
    ("Distance", "float"),
    ("Elevation", "float"),
    ("RoadSlope", "float"),
    ("Curvature", "float"),
    ("BaseSpeed", "float"),
    ("BaseTime", "float"),
    ("TrafficSpeed", "float"),
    ("TrafficTime", "float"),
    ("SpeedLimit", "int"),
    ("Temperature", "float"),
    ("Pressure", "float"),
    ("Humidity", "float"),
    ("WindSpeed", "float"),
    ("WindDirection", "int"),
    ("VehicleDirection", "float"),
    ("WindSpeedProjection", "float"),
    ("SolarIrradiance", "int"),
    ("DistanceToCharging", "float"),
    ("PowerConnector", "int"),
]
DRIVE_CYCLE_NAMES = [n for n, _ in DRIVE_CYCLE_FIELDS]

# Vehicle trace and taxi ride records.
VEHICLE_TRACE_FIELDS = [
    ("Time", "float"),
    ("Latitude", "float"),
    ("Longitude", "float"),
    ("Distance", "float"),
    ("Elevation", "float"),
]
TAXI_RIDE_FIELDS = [
    ("vendorId", "int"),
    ("passenger_count", "int"),
    ("trip_distance", "float"),
    ("payment_type", "int"),
    ("total_amount", "float"),
]

# Ambient trace: nine optional text fields.
AMBIENT_NAMES = [
    "Time",
    "T_Amb",
    "Phi_Amb",
    "Road_Grad",
    "Veh_Spd",
    "Wind_Spd_Proj",
    "Solar_Rad",
    "DistanceChargeStation",
    "PowerConnector",
]

# Ride CSV files, as typed by the declared schema.
TAXI_TRIP_DDL = (
    "VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)
_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
}


def struct_of(ddl: str) -> T.StructType:
    """A StructType from a flat ``name type, ...`` list of simple types."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[typ]))
    return T.StructType(fields)


TAXI_TRIP_SCHEMA = struct_of(TAXI_TRIP_DDL)

# Registry ids of the schemas the jobs use.
DRIVE_CYCLE_KEY_ID = 1
DRIVE_CYCLE_VALUE_ID = 2
VEHICLE_TRACE_KEY_ID = 3
VEHICLE_TRACE_VALUE_ID = 4
TAXI_RIDE_KEY_ID = 5
TAXI_RIDE_VALUE_ID = 6
ORDER_VALUE_ID = 7
AMBIENT_VALUE_ID = 8


def avro_record_json(name: str, fields: list[tuple[str, str]], nullable: bool = False) -> str:
    """The Avro schema JSON of a flat record; ``nullable`` makes every field ``[T, "null"]``."""
    import json

    return json.dumps(
        {
            "type": "record",
            "name": name,
            "fields": [{"name": n, "type": [t, "null"] if nullable else t} for n, t in fields],
        }
    )
