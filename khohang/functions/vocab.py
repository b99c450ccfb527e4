"""Vocabulary standardisation: raw landed terms to canonical values.

Each domain is data: a synonym table (keys are cleaned, upper-cased raw
terms), the value for a missing input, and the policy for an unknown term.
Every canonical value also maps to itself, keys are whole upper-cased terms,
and a value is never matched by substring.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from khohang.functions.text import clean_text, python_title

# Miss policies: keep the upper-cased input, title-case it, use a fixed
# value, or give NULL.
UPPER, TITLE, FIXED, NULL = "upper", "title", "fixed", "null"


@dataclass(frozen=True)
class Vocabulary:
    name: str
    synonyms: dict
    null_value: str | None
    miss: str
    miss_value: str | None = None
    canonical_values: tuple = field(default=())

    def table(self) -> dict:
        """Synonyms plus every canonical value mapped to itself."""
        out = dict(self.synonyms)
        for v in set(self.synonyms.values()) | set(self.canonical_values):
            out.setdefault(v.upper(), v)
        return out


# Sales payment methods (canonical: Tiền mặt, Chuyển khoản, Thẻ, QR Code, COD).
SALES_PAYMENT = Vocabulary(
    "sales_payment_method",
    {
        "TIEN MAT": "Tiền mặt", "CASH": "Tiền mặt",
        "CHUYEN KHOAN": "Chuyển khoản", "TRANSFER": "Chuyển khoản", "BANK": "Chuyển khoản",
        "BANKING": "Chuyển khoản",
        "THE": "Thẻ", "CARD": "Thẻ", "CREDIT CARD": "Thẻ", "DEBIT CARD": "Thẻ", "CARD PAYMENT": "Thẻ",
        "QR": "QR Code", "QRCODE": "QR Code", "VIETQR": "QR Code", "VNPAY QR": "QR Code",
        "VNPAYQR": "QR Code", "QR PAYMENT": "QR Code",
        "COD": "COD", "TRA SAU": "COD", "CASH ON DELIVERY": "COD",
        # e-wallets are kept under their own upper-cased names
        "MOMO": "MOMO", "ZALOPAY": "ZALOPAY", "VNPAY": "VNPAY", "PAYOO": "PAYOO", "EWALLET": "EWALLET",
    },
    "Tiền mặt", UPPER,
)

# Sales channels (canonical: InStore, Online, POS, Telephone, Social Media).
SALES_CHANNEL = Vocabulary(
    "sales_channel",
    {
        "INSTORE": "InStore", "OFFLINE": "InStore", "TRADITIONAL": "InStore", "CUA HANG": "InStore",
        "SHOP": "InStore",
        "ONLINE": "Online", "E-COMMERCE": "Online", "WEBSITE": "Online", "ECOMMERCE": "Online",
        "LAZADA": "Online", "SHOPEE": "Online", "TIKTOK": "Online",
        "POS": "POS",
        "TELEPHONE": "Telephone", "CALL": "Telephone", "HOTLINE": "Telephone",
        "SOCIAL": "Social Media", "FACEBOOK": "Social Media", "ZALO": "Social Media",
        "MESSENGER": "Social Media",
    },
    "InStore", UPPER,
)

# Sales groups (canonical: Bán lẻ, Bán sỉ, Bán online); unknown terms are retail.
SALES_GROUP = Vocabulary(
    "sales_group",
    {
        "BAN LE": "Bán lẻ", "RETAIL": "Bán lẻ", "LE": "Bán lẻ",
        "BAN SI": "Bán sỉ", "WHOLESALE": "Bán sỉ", "SI": "Bán sỉ",
        "BAN ONLINE": "Bán online", "ONLINE": "Bán online", "ECOMMERCE": "Bán online",
    },
    "Bán lẻ", FIXED, "Bán lẻ",
)

# Stock movement types.
STOCK_MOVEMENT = Vocabulary(
    "stock_movement_type",
    {
        "DAILY COUNT": "Daily Count", "COUNT": "Daily Count", "INVENTORY COUNT": "Daily Count",
        "KIEM KE": "Daily Count", "DAILY": "Daily Count",
        "ADJUSTMENT": "Adjustment", "ADJUST": "Adjustment", "ADJUSTED": "Adjustment",
        "DIEU CHINH": "Adjustment",
        "TRANSFER IN": "Transfer In", "TRANSFERIN": "Transfer In", "NHAP CHUYEN": "Transfer In",
        "RECEIVE": "Transfer In",
        "TRANSFER OUT": "Transfer Out", "TRANSFEROUT": "Transfer Out", "XUAT CHUYEN": "Transfer Out",
        "SEND": "Transfer Out",
        "PURCHASE": "Purchase Receipt", "NHAP KHO": "Purchase Receipt", "RECEIVING": "Purchase Receipt",
        "SALE": "Sales Deduction", "BAN": "Sales Deduction", "SALES": "Sales Deduction",
    },
    "Daily Count", UPPER,
)

# Purchase payment methods (fewer synonyms than sales).
PURCHASE_PAYMENT = Vocabulary(
    "purchase_payment_method",
    {
        "TIEN MAT": "Tiền mặt", "CASH": "Tiền mặt",
        "CHUYEN KHOAN": "Chuyển khoản", "TRANSFER": "Chuyển khoản", "BANK": "Chuyển khoản",
        "BANKING": "Chuyển khoản",
        "THE": "Thẻ", "CARD": "Thẻ", "CREDIT CARD": "Thẻ", "DEBIT CARD": "Thẻ",
        "COD": "COD", "TRA SAU": "COD",
        # e-wallets are kept under their own upper-cased names
        "MOMO": "MOMO", "ZALOPAY": "ZALOPAY", "VNPAY": "VNPAY",
    },
    "Tiền mặt", UPPER,
)

# Goods-received quality status.
QUALITY_STATUS = Vocabulary(
    "quality_status",
    {
        "PASSED": "Passed", "OK": "Passed", "DAT": "Passed", "GOOD": "Passed", "QUALIFIED": "Passed",
        "FAILED": "Failed", "LOI": "Failed", "KHONG DAT": "Failed", "NOT OK": "Failed",
        "REJECTED": "Failed",
        "PENDING": "Pending", "CHO": "Pending", "DANG CHO": "Pending", "INSPECTING": "Pending",
        "CONDITIONAL": "Conditional", "CO DIEU KIEN": "Conditional",
        "CONDITIONALLY PASSED": "Conditional",
    },
    "Pending", UPPER,
)

# Supplier invoice payment status.
PAYMENT_STATUS = Vocabulary(
    "payment_status",
    {
        "PAID": "Paid", "DA THANH TOAN": "Paid", "DA TT": "Paid", "COMPLETED": "Paid", "COMPLETE": "Paid",
        "PENDING": "Pending", "CHO": "Pending", "CHUA TT": "Pending", "UNPAID": "Pending",
        "PARTIAL": "Partial", "MOT PHAN": "Partial", "PARTIALLY PAID": "Partial",
        "OVERDUE": "Overdue", "QUA HAN": "Overdue", "LATE": "Overdue",
        "CANCELLED": "Cancelled", "DA HUY": "Cancelled", "CANCELED": "Cancelled",
        "REFUNDED": "Refunded", "DA HOAN": "Refunded", "REFUND": "Refunded",
    },
    "Pending", UPPER,
)

# Retail product categories.
PRODUCT_CATEGORY = Vocabulary(
    "product_category",
    {
        "THUC PHAM": "Thực phẩm", "FOOD": "Thực phẩm", "TP": "Thực phẩm",
        "DO UONG": "Đồ uống", "DRINK": "Đồ uống", "BEVERAGE": "Đồ uống",
        "SUA": "Sữa", "MILK": "Sữa", "DAIRY": "Sữa",
        "MY PHAM": "Mỹ phẩm", "COSMETIC": "Mỹ phẩm", "BEAUTY": "Mỹ phẩm",
        "DIEN MAY": "Điện máy", "ELECTRONIC": "Điện máy", "APPLIANCE": "Điện máy",
        "THOI TRANG": "Thời trang", "FASHION": "Thời trang",
        "GIA DUNG": "Gia dụng", "HOUSEWARE": "Gia dụng",
        "SACH": "Sách", "BOOK": "Sách",
        "THE THAO": "Thể thao", "SPORT": "Thể thao",
        "MEBELL": "Nội thất", "FURNITURE": "Nội thất",
        "OTO": "Ô tô", "CAR": "Ô tô",
        "XE MAY": "Xe máy", "MOTORCYCLE": "Xe máy",
        "THUOC": "Dược phẩm", "PHARMACY": "Dược phẩm", "PHARMA": "Dược phẩm",
        "VAN PHONG PHAM": "Văn phòng phẩm", "STATIONERY": "Văn phòng phẩm",
        "ME VA BE": "Mẹ và Bé", "BABY": "Mẹ và Bé", "MOTHER CHILD": "Mẹ và Bé",
    },
    "Khác", TITLE,
)

# Customer cities and provinces.
CUSTOMER_CITY = Vocabulary(
    "customer_city",
    {
        "HA NOI": "Hà Nội", "HANOI": "Hà Nội", "HN": "Hà Nội",
        "HO CHI MINH": "Hồ Chí Minh", "HOCHIMINH": "Hồ Chí Minh", "TP HCM": "Hồ Chí Minh",
        "TPHCM": "Hồ Chí Minh", "HCM": "Hồ Chí Minh",
        "DA NANG": "Đà Nẵng", "DANANG": "Đà Nẵng", "DN": "Đà Nẵng",
        "CAN THO": "Cần Thơ", "CANTHO": "Cần Thơ",
        "HAIPHONG": "Hải Phòng", "HP": "Hải Phòng",
        "BRVT": "Bà Rịa - Vũng Tàu", "VUNGT AU": "Bà Rịa - Vũng Tàu",
        "LONG AN": "Long An", "BINH DUONG": "Bình Dương", "DONG NAI": "Đồng Nai",
    },
    None, TITLE,
)

# Store cities.
STORE_CITY = Vocabulary(
    "store_city",
    {
        "HA NOI": "Hà Nội", "HANOI": "Hà Nội", "HN": "Hà Nội",
        "HO CHI MINH": "Hồ Chí Minh", "HOCHIMINH": "Hồ Chí Minh", "TP HCM": "Hồ Chí Minh",
        "TPHCM": "Hồ Chí Minh", "HCM": "Hồ Chí Minh",
        "DA NANG": "Đà Nẵng", "DANANG": "Đà Nẵng", "DN": "Đà Nẵng",
        "CAN THO": "Cần Thơ", "CANTHO": "Cần Thơ",
    },
    None, TITLE,
)

# Gender; anything else is unknown.
GENDER = Vocabulary(
    "gender",
    {
        "NAM": "Nam", "M": "Nam", "MALE": "Nam", "0": "Nam", "TRUE": "Nam",
        "NU": "Nữ", "NỮ": "Nữ", "FEMALE": "Nữ", "F": "Nữ", "1": "Nữ", "FALSE": "Nữ",
    },
    None, NULL,
)

# Customer types; unknown terms are retail customers.
CUSTOMER_TYPE = Vocabulary(
    "customer_type",
    {
        "KHACH LE": "Khách lẻ", "RETAIL": "Khách lẻ", "LE": "Khách lẻ", "INDIVIDUAL": "Khách lẻ",
        "KHACH SI": "Khách sỉ", "WHOLESALE": "Khách sỉ", "SI": "Khách sỉ", "BUSINESS": "Khách sỉ",
        "KHACH VIP": "Khách VIP", "VIP": "Khách VIP", "PREMIUM": "Khách VIP",
        "KHACH ONLINE": "Khách online", "ONLINE": "Khách online",
        "CORPORATE": "Khách doanh nghiệp",
    },
    "Khách lẻ", FIXED, "Khách lẻ",
)

# Employee job titles.
POSITION = Vocabulary(
    "position",
    {
        "QUAN LY": "Quản lý", "QL": "Quản lý", "MANAGER": "Quản lý",
        "GM": "Giám đốc", "DIRECTOR": "Giám đốc",
        "BAN HANG": "Bán hàng", "BH": "Bán hàng", "SALE": "Bán hàng", "SALES": "Bán hàng",
        "SALESMAN": "Bán hàng",
        "THU NGAN": "Thu ngân", "TN": "Thu ngân", "CASHIER": "Thu ngân",
        "KE TOAN": "Kế toán", "KT": "Kế toán", "ACCOUNTANT": "Kế toán",
        "KHO": "Kho", "WAREHOUSE": "Kho", "INVENTORY": "Kho",
        "GIAO HANG": "Giao hàng", "DELIVERY": "Giao hàng", "SHIPPER": "Giao hàng",
        "BAO VE": "Bảo vệ", "SECURITY": "Bảo vệ",
        "VE SINH": "Vệ sinh", "CLEANER": "Vệ sinh",
        "HR": "Nhân sự", "NHAN SU": "Nhân sự", "HUMAN RESOURCES": "Nhân sự",
        "MARKETING": "Marketing",
        "IT": "IT", "IT SUPPORT": "IT",
        "RECEPTIONIST": "Lễ tân", "LE TAN": "Lễ tân", "RECEPTION": "Lễ tân",
    },
    None, TITLE,
)

# Employee departments.
DEPARTMENT = Vocabulary(
    "department",
    {
        "BAN HANG": "Bán hàng", "SALES": "Bán hàng", "BH": "Bán hàng",
        "KE TOAN": "Kế toán", "ACCOUNTING": "Kế toán", "KT": "Kế toán",
        "KHO": "Kho", "WAREHOUSE": "Kho",
        "NHAN SU": "Nhân sự", "HR": "Nhân sự", "HUMAN RESOURCES": "Nhân sự",
        "MARKETING": "Marketing",
        "IT": "IT",
        "ADMIN": "Hành chính", "HANH CHINH": "Hành chính", "ADMINISTRATION": "Hành chính",
        "LOGISTICS": "Logistics", "LOGISTIC": "Logistics",
        "CHAM SOC KHACH HANG": "Chăm sóc khách hàng", "CSKH": "Chăm sóc khách hàng",
        "CUSTOMER SERVICE": "Chăm sóc khách hàng",
        "LE TAN": "Lễ tân", "RECEPTION": "Lễ tân",
        "BAO VE": "Bảo vệ", "SECURITY": "Bảo vệ",
    },
    None, TITLE,
)

# Work shifts.
SHIFT = Vocabulary(
    "shift",
    {
        "SANG": "Sáng", "MORNING": "Sáng", "DAY": "Sáng",
        "CHIEU": "Chiều", "AFTERNOON": "Chiều",
        "DEM": "Đêm", "NIGHT": "Đêm",
        "FULL TIME": "Hành chính", "CA HANH CHINH": "Hành chính", "REGULAR": "Hành chính",
        "ROTATING": "Luân phiên", "LUAN PHIEN": "Luân phiên",
    },
    "Sáng", TITLE,
)

ALL_VOCABULARIES = [
    SALES_PAYMENT, SALES_CHANNEL, SALES_GROUP, STOCK_MOVEMENT, PURCHASE_PAYMENT,
    QUALITY_STATUS, PAYMENT_STATUS, PRODUCT_CATEGORY, CUSTOMER_CITY, STORE_CITY,
    GENDER, CUSTOMER_TYPE, POSITION, DEPARTMENT, SHIFT,
]


def _mapped(table: dict, key: Column) -> Column:
    """The table's value for ``key``, NULL when it has none."""
    terms: dict[str, list[str]] = {}
    for k in sorted(table):
        terms.setdefault(table[k], []).append(k)
    found = F.when(F.lit(False), F.lit(None).cast("string"))
    for value, keys in terms.items():
        found = found.when(key.isin(keys), F.lit(value))
    return found


def lookup(vocab: Vocabulary, c) -> Column:
    """The canonical value from the synonym table, NULL when the term is unknown."""
    return _mapped(vocab.table(), clean_text(c, upper=True))


def is_miss(vocab: Vocabulary, c) -> Column:
    """True when a non-null cleaned term has no synonym."""
    key = clean_text(c, upper=True)
    return key.isNotNull() & lookup(vocab, c).isNull()


def canonical(vocab: Vocabulary, c, cleaned: bool = False) -> Column:
    """Standardise a raw term: NULL input gives ``null_value``; a known term its
    canonical value; an unknown one follows the domain's miss policy.

    ``cleaned`` says the input is already cleaned and upper-cased."""
    key = (F.col(c) if isinstance(c, str) else c) if cleaned else clean_text(c, upper=True)
    mapped = _mapped(vocab.table(), key)
    if vocab.miss == UPPER:
        miss = key
    elif vocab.miss == TITLE:
        miss = python_title(key)
    elif vocab.miss == FIXED:
        miss = F.lit(vocab.miss_value)
    else:
        miss = F.lit(None).cast("string")
    return F.when(key.isNull(), F.lit(vocab.null_value).cast("string")).otherwise(F.coalesce(mapped, miss))
