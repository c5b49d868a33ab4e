"""Input schemas, star table schemas and the fixed rule tables.

Inputs are always read with these explicit schemas: schema inference costs an
extra pass over the data and lets column types drift between files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Quote record as delivered by the price service (12 fields).
PAYLOAD = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("TypeName", T.StringType()),
        T.StructField("BranchName", T.StringType()),
        T.StructField("Buy", T.StringType()),
        T.StructField("BuyValue", T.DoubleType()),
        T.StructField("Sell", T.StringType()),
        T.StructField("SellValue", T.DoubleType()),
        T.StructField("BuyDiffer", T.StringType()),
        T.StructField("BuyDifferValue", T.DoubleType()),
        T.StructField("SellDiffer", T.StringType()),
        T.StructField("SellDifferValue", T.DoubleType()),
        T.StructField("GroupDate", T.StringType()),
    ]
)

# Flat quote rows: day dd/MM/yyyy, product code, comma-grouped prices, payload.
FLAT = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("buy", T.StringType()),
        T.StructField("sell", T.StringType()),
        T.StructField("payload", PAYLOAD),
    ]
)

POINT = T.StructType(
    [
        T.StructField("gia_mua", T.StringType()),
        T.StructField("gia_ban", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)
GOLD_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("data", T.ArrayType(POINT)),
    ]
)
LOCATION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("gold_type", T.ArrayType(GOLD_TYPE)),
    ]
)
# Nested quote documents: day yyyyMMdd, locations -> products -> price points.
NESTED = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField(
            "data",
            T.StructType([T.StructField("locations", T.ArrayType(LOCATION))]),
        ),
    ]
)

# Fetch log of the quote service.
REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

ANSWERS = T.StructType(
    [
        T.StructField("answer_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CHECKPOINTS = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("progress", T.StringType()),
    ]
)

# Crawl record: what one quote of a reply becomes (all text).
RECORD = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("buy", T.StringType()),
        T.StructField("sell", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

SOURCE_DIM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
TYPE_DIM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("purity", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)
LOCATION_DIM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)
TIME_DIM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("date_time", T.DateType()),
    ]
)
DIM_SCHEMAS = {
    "source": SOURCE_DIM,
    "type": TYPE_DIM,
    "location": LOCATION_DIM,
    "time": TIME_DIM,
}

# Stored fact row: prices, audit columns and four foreign keys.  year and
# month are the partition columns of the fact folder; load_id names the run
# (or stream batch) that appended the row.
FACT = T.StructType(
    [
        T.StructField("buy_price", T.DoubleType()),
        T.StructField("sell_price", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("is_deleted", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("recorded_by", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("type_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

# Columns of a loaded fact as users see it: dimension attributes, not ids.
STAR_COLUMNS = [
    "source_name",
    "type_name",
    "purity",
    "category",
    "city",
    "region",
    "date_time",
    "hour",
    "buy_price",
    "sell_price",
    "unit",
    "is_deleted",
    "recorded_by",
]

# ---------------------------------------------------------------------------
# Fixed rule tables.  These values must stay exactly as written: they decide
# which place and purity a quote gets.
# ---------------------------------------------------------------------------

NORTH = "Miền Bắc"
CENTRE = "Miền Trung"
SOUTH = "Miền Nam"
UNKNOWN = "Unknown"

# Place keys (lower case) per region, in declared match order: 24 north,
# 21 centre, 21 south.  The first key contained in a branch name wins.
PLACE_KEYS = {
    NORTH: [
        "hà nội", "hn", "hải phòng", "quảng ninh", "bắc giang", "bắc ninh",
        "bắc kạn", "cao bằng", "lạng sơn", "thái nguyên", "tuyên quang",
        "phú thọ", "vĩnh phúc", "hòa bình", "hà nam", "nam định", "ninh bình",
        "thái bình", "hà giang", "lai châu", "điện biên", "sơn la", "lào cai",
        "yên bái",
    ],
    CENTRE: [
        "đà nẵng", "dn", "quảng bình", "quảng trị", "thừa thiên huế", "huế",
        "nghệ an", "hà tĩnh", "quảng nam", "quảng ngãi", "bình định",
        "phú yên", "khánh hòa", "nha trang", "ninh thuận", "bình thuận",
        "kon tum", "gia lai", "đắk lắk", "đắk nông", "lâm đồng",
    ],
    SOUTH: [
        "hồ chí minh", "hcm", "sài gòn", "bình dương", "bình phước",
        "đồng nai", "tây ninh", "bà rịa vũng tàu", "vũng tàu", "cần thơ",
        "an giang", "kiên giang", "đồng tháp", "vĩnh long", "trà vinh",
        "bến tre", "long an", "hậu giang", "sóc trăng", "bạc liêu", "cà mau",
    ],
}


def capitalise_words(text: str) -> str:
    """First letter of each space-separated word upper-cased, rest untouched."""
    return " ".join(w[:1].upper() + w[1:] for w in text.split(" "))


# (ord, key, city, region) in declared order; ord starts at 1.
PLACES = [
    (i + 1, key, capitalise_words(key), region)
    for i, (key, region) in enumerate(
        (k, r) for r in (NORTH, CENTRE, SOUTH) for k in PLACE_KEYS[r]
    )
]

# Karat keys and their purity, in match order (longest key first, then as
# listed).  A karat key does not count when the letter g follows it.
KARAT_PURITY = [
    ("24k", "99.99"), ("23k", "95.8"), ("22k", "91.6"), ("21k", "87.5"),
    ("18k", "75.0"), ("16k", "68.0"), ("14k", "58.3"), ("12k", "50.0"),
    ("10k", "41.66"), ("9k", "37.5"), ("8k", "33.3"),
]
# Pack keys: a kilo bar or a tael pack means fine gold.
PACK_KEYS = ["kg", "10l", "1l"]
PACK_PURITY = "99.99"
# Fineness marks, tried in this order after karats and packs.
FINE_9999 = ["9999", "99,99", "99.99", "999.9"]
FINE_999 = ["999", "99,9", "99.9"]
FINENESS = [
    ("992", "99.2"), ("99", "99.0"), ("75", "75.0"), ("68", "68.0"),
    ("650", "65.0"), ("61", "61.0"), ("58", "58.3"), ("585", "58.5"),
    ("50", "50.0"), ("416", "41.66"), ("41", "41.7"),
]

# Category keywords (lower case).
BAR_MARK = "sjc"
BAR_SIZES = ["1l", "10l", "kg"]
RING_WORDS = ["nhẫn", "chỉ"]
JEWELRY_WORDS = ["nữ trang", "trang sức", "pnj", "doji"]
# Category of a missing product name; the misspelling is the established value.
NULL_CATEGORY = "toher"

# Region keywords tried for a nested branch whose best similarity is below the
# threshold: (keywords, city, region), first hit wins.
REGION_KEYWORDS = [
    (["miền tây"], UNKNOWN, "Miền Tây"),
    (["tây nguyên"], UNKNOWN, "Tây Nguyên"),
    (["miền bắc"], UNKNOWN, NORTH),
    (["miền trung"], UNKNOWN, CENTRE),
    (["miền nam", "tphcm", "tp hcm", "ho chi minh", "hcm"], "Hồ Chí Minh", SOUTH),
]
SIMILARITY_THRESHOLD = 0.75

# Load constants (defaults of the load parameters).
UNIT = "VNĐ/Lượng"
FLAT_SOURCE = ("SJC", "https://sjc.com.vn", "Giá vàng SJC chính thức")
NESTED_SOURCE = (
    "Crawl PNJ/SJC",
    "https://www.giavang.pnj.com.vn/",
    "Dữ liệu crawl PNJ/SJC theo khu vực/giờ",
)
RECORDED_BY = "aurum"
FLAT_HOUR = 12
DEFAULT_HOUR = 12

# Keys of a reply wrapper object holding the record array, in lookup order.
WRAPPER_KEYS = ["data", "items", "result", "Result", "Rows", "rows", "List"]
# Record keys for the product, buy and sell texts, in lookup order.
TYPE_KEYS = ["type", "Type", "Loai", "Ten", "Product", "Name"]
BUY_KEYS = ["buy", "Buy", "Mua", "bid", "Bid"]
SELL_KEYS = ["sell", "Sell", "Ban", "ask", "Ask"]
# Time zone of the crawl calendar.
CRAWL_ZONE = "Asia/Bangkok"
