"""Names that exports use for the columns of each feed.

A header is known in any case and with any outer white space; accents and inner
spaces count, as they are part of the name.
"""

from __future__ import annotations

from collections.abc import Mapping

#: Feed table by the folder that its files land in.
FEED_OF_FOLDER = {
    "sales": "sales_feed", "inventory": "stock_feed", "purchases": "purchase_feed", "products": "product_feed",
    "suppliers": "supplier_feed", "stores": "store_feed", "customers": "customer_feed", "employees": "employee_feed",
}

# Columns that several feeds share.
_CONTACT = {
    "phone": "DienThoai, Điện Thoại, Phone, PhoneNumber, Mobile, SDT",
    "email": "Email, Email Address, EmailAddress",
    "address": "DiaChi, Địa Chỉ, Address",
    "city": "ThanhPho, Thành Phố, City, Province",
}
_PERSON = {
    "full_name": "HoTen, Họ Tên, Full Name, FullName, Name",
    "gender": "GioiTinh, Giới Tính, Gender, Sex",
    "birth_date": "NgaySinh, Ngày Sinh, DateOfBirth, BirthDate, DOB",
}
_LINE = {
    "product_code": "MaSP, Mã SP, Product Code, ProductCode, Product",
    "store_code": "MaCH, Mã CH, Store Code, StoreCode, CuaHang",
    "quantity": "SoLuong, Số Lượng, Quantity, Qty",
    "discount": "ChietKhau, Chiết Khấu, Discount",
    "payment_method": "PhuongThucTT, Phương Thức TT, Payment Method, Payment, PTTT",
}

#: Per feed: each column and the headers it goes by.
HEADERS: dict[str, dict[str, str]] = {
    "sales_feed": _LINE | {
        "invoice_number": "MaHoaDon, Mã Hóa Đơn, SoHoaDon, So Hoa Don, Invoice Number, InvoiceNo, Invoice",
        "line_number": "SoDong, Số Dòng, Line",
        "sale_date": "NgayBan, Ngày Bán, Ngày, Date, Sale Date, SaleDate, DateOfSale",
        "product_code": _LINE["product_code"] + ", San Pham",
        "customer_code": "MaKH, Mã KH, Customer Code, CustomerCode, KhachHang",
        "employee_code": "MaNV, Mã NV, Employee Code, EmployeeCode, NhanVien",
        "unit_price": "DonGiaBan, Đơn Giá, DonGia, Unit Price, UnitPrice, Price",
        "sales_channel": "KenhBan, Kênh Bán, Sales Channel, Channel",
        "sales_group": "NhomBanHang, Nhóm Bán Hàng, Sales Group",
        "is_return": "IsHoanTra, Is Hoan Tra, HoanTra, IsReturn, Return",
        "return_reason": "LyDoHoanTra, Lý Do Hoàn Trả, Return Reason",
    },
    "stock_feed": {
        "store_code": "MaCH, Mã Cửa Hàng, Store Code, StoreCode, CuaHang",
        "product_code": _LINE["product_code"],
        "snapshot_date": "NgayChot, Ngày Chốt, Ngay, Snapshot Date, SnapshotDate, Date",
        "opening_qty": "TonDauNgay, Tồn Đầu Ngày, TonDau, Opening Qty, OpeningQty",
        "received_qty": "NhapTrongNgay, Nhập Trong Ngày, Nhap, SoLuongNhap, Received Qty, ReceivedQty",
        "sold_qty": "BanTrongNgay, Bán Trong Ngày, Ban, SoLuongBan, Sold Qty, SoldQty",
        "returned_qty": "TraLaiNhap, Trả Lại Nhập, TraLai, Return To Supplier, ReturnToSupplier",
        "adjusted_qty": "DieuChinh, Điều Chỉnh, SoLuongDieuChinh, Adjustment",
        "unit_cost": "DonGiaVon, Đơn Giá Vốn, GiaVon, Unit Cost, UnitCost, CostPrice",
        "reorder_level": "MucTonToiThieu, Mức Tồn Tối Thiểu, Reorder Level, ReorderLevel",
        "movement_type": "LoaiChuyen, Loại Chuyển, TransType, TransactionType",
    },
    "purchase_feed": _LINE | {
        "order_number": "SoPhieuNhap, Số Phiếu Nhập, PhieuNhap, SoPhieu, Purchase Order, PurchaseOrder, PONumber",
        "line_number": "SoDong, Số Dòng, Line Number, LineNumber",
        "purchase_date": "NgayNhap, Ngày Nhập, Purchase Date, PurchaseDate, Date",
        "supplier_code": "MaNCC, Mã NCC, NhaCungCap, NCC, Supplier Code, SupplierCode",
        "unit_cost": "DonGiaNhap, Đơn Giá Nhập, GiaNhap, Unit Cost, UnitCost, Cost",
        "tax": "ThueGTGT, Thuế GTGT, VAT, Tax",
        "grn_number": "SoGRN, Số GRN, GRN Number, GRNNumber, GRN",
        "grn_date": "NgayGRN, Ngày GRN, GRN Date, GRNDate",
        "received_qty": "SoLuongThucNhan, Số Lượng Thực Nhận, Actual Received, ReceivedQty",
        "received_date": "NgayNhanHang, Ngày Nhận Hàng, Received Date, ReceivedDate",
        "quality_status": "TinhTrangChatLuong, Tình Trạng Chất Lượng, ChatLuong, Quality Status, QualityStatus",
        "payment_status": "TinhTrangThanhToan, Tình Trạng Thanh Toán, TinhTrangTT, Payment Status, PaymentStatus",
        "due_date": "HanThanhToan, Hạn Thanh Toán, Payment Due Date, PaymentDueDate, DueDate",
        "notes": "GhiChu, Ghi Chú, Notes, Comment",
    },
    "product_feed": {
        "product_code": _LINE["product_code"] + ", MaSanPham",
        "product_name": "TenSP, Tên SP, SanPham, TenSanPham, Product Name, ProductName, Name, Name_Vi",
        "category": "DanhMuc, Danh Mục, NhomSanPham, LoaiSanPham, Category, CategoryName",
        "brand": "ThuongHieu, Thương Hiệu, HangSX, NhaSanXuat, Brand, BrandName",
        "subcategory": "PhanLoai, Phân Loại, PhanLoaiSanPham, Sub Category, SubCategory",
        "unit_cost": "GiaVon, Giá Vốn, GiaCost, DonGiaVon, CostPrice, UnitCost",
        "list_price": "GiaNiemYet, Giá Niêm Yết, GiaBan, DonGiaBan, ListPrice, UnitPrice",
        "sku": "SKU, Product SKU, ProductSKU, SKUCode",
        "barcode": "Barcode, Bar Code, EAN, EAN13",
    },
    "supplier_feed": _CONTACT | {
        "supplier_code": "MaNCC, Mã NCC, NCC, Supplier Code, SupplierCode, Code",
        "supplier_name": "TenNCC, Tên NCC, NhaCungCap, Supplier Name, SupplierName, Name",
        "contact_name": "NguoiLienHe, Người Liên Hệ, Nguoi Lien He, LienHe, Contact Person, ContactPerson, Contact",
        "contact_title": "ChucVu, Chức Vụ, Contact Title, ContactTitle, Title",
        "country": "QuocGia, Quốc Gia, Country",
        "tax_code": "MaSoThue, Mã Số Thuế, MST, Tax ID, TaxID, TaxCode",
        "payment_terms": "DieuKhoanTT, Điều Khoản TT, DieuKhoan, Payment Terms, PaymentTerms, Terms",
    },
    "store_feed": _CONTACT | {
        "store_code": "MaCH, Mã CH, Store Code, StoreCode, ShopCode",
        "store_name": "TenCH, Tên CH, CuaHang, TenCuaHang, Store Name, StoreName, Name",
        "city": _CONTACT["city"] + ", TinhThanh",
        "store_type": "LoaiCH, Loại CH, LoaiCuaHang, Store Type, StoreType, Type",
        "address": _CONTACT["address"] + ", AddressLine",
        "ward": "Phuong, Phường, Ward",
        "district": "Quan, Quận, District",
        "region": "Vung, Vùng, Region, Zone",
        "manager_name": "NguoiQuanLy, Người Quản Lý, QuanLy, Store Manager, StoreManager, Manager",
        "open_date": "NgayKhaiTruong, Ngày Khai Trương, KhaiTruong, Open Date, OpenDate, OpeningDate",
        "close_date": "NgayDongCua, Ngày Đóng Cửa, DongCua, Close Date, CloseDate, EndDate",
    },
    "customer_feed": _PERSON | _CONTACT | {
        "customer_code": "MaKH, Mã KH, MaKhachHang, Customer Code, CustomerCode, Customer",
        "full_name": _PERSON["full_name"] + ", TenKhachHang, KhachHang",
        "customer_type": "LoaiKH, Loại KH, Customer Type, CustomerType, Type",
        "loyalty_tier": "HangTV, Hạng TV, Hang, Loyalty Tier, LoyaltyTier, Rank",
        "loyalty_points": "DiemTichLuy, Điểm Tích Lũy, Diem, Loyalty Points, LoyaltyPoints, Points",
        "member_since": "NgayDangKy, Ngày Đăng Ký, Member Since, MemberSince, RegistrationDate, JoinDate",
    },
    "employee_feed": _PERSON | {
        "employee_code": "MaNV, Mã NV, MaNhanVien, NhanVien, Employee Code, EmployeeCode, Employee",
        "full_name": _PERSON["full_name"] + ", TenNhanVien",
        "phone": _CONTACT["phone"],
        "email": _CONTACT["email"],
        "position": "ChucVu, Chức Vụ, Position, JobTitle",
        "department": "PhongBan, Phòng Ban, Department, Dept",
        "shift": "CaLamViec, Ca Làm Việc, Ca, Shift, WorkShift",
        "hire_date": "NgayVaoLam, Ngày Vào Làm, Hire Date, HireDate, StartDate, JoinDate",
        "termination_date": "NgayNghiViec, Ngày Nghỉ Việc, Termination Date, TerminationDate, EndDate, ResignDate",
    },
}

#: Columns without which a file cannot be used.
REQUIRED = {
    "sales_feed": ["invoice_number", "product_code", "quantity", "sale_date", "store_code", "unit_price"],
    "stock_feed": ["opening_qty", "product_code", "received_qty", "snapshot_date", "sold_qty", "store_code", "unit_cost"],
    "purchase_feed": ["line_number", "order_number", "product_code", "purchase_date", "quantity", "store_code", "supplier_code", "unit_cost"],
    "product_feed": ["category", "product_code", "product_name"],
    "supplier_feed": ["supplier_code", "supplier_name"],
    "store_feed": ["city", "store_code", "store_name"],
    "customer_feed": ["customer_code", "full_name"],
    "employee_feed": ["employee_code", "full_name"],
}

#: Values of optional columns that a file does not have; the others are null.
DEFAULTS = {
    "sales_feed": {"line_number": "1", "discount": "0", "payment_method": "Tiền mặt", "sales_channel": "InStore", "sales_group": "Bán lẻ", "is_return": "0"},
    "stock_feed": {"returned_qty": "0", "adjusted_qty": "0", "reorder_level": "0", "movement_type": "Daily Count"},
    "purchase_feed": {"discount": "0", "tax": "0", "quality_status": "Passed", "payment_status": "Pending", "payment_method": "Tiền mặt"},
    "product_feed": {"unit_cost": "0", "list_price": "0"},
    "supplier_feed": {"country": "Việt Nam"},
    "store_feed": {"store_type": "Cửa hàng truyền thống"},
    "customer_feed": {"customer_type": "Khách lẻ", "loyalty_tier": "Bronze", "loyalty_points": "0"},
    "employee_feed": {"shift": "Sáng"},
}

_COLUMN_OF = {feed: {name.casefold(): column for column, names in columns.items() for name in names.split(", ")} for feed, columns in HEADERS.items()}


def named_columns(feed: str, titles: Mapping[int, str]) -> dict[str, int]:
    """The places of a feed's columns among the titles of a file; of two titles for a column, the first counts."""
    places: dict[str, int] = {}
    for place, title in titles.items():
        column = _COLUMN_OF[feed].get(title.strip().casefold())
        if column:
            places.setdefault(column, place)
    return places


def missing_columns(feed: str, places: Mapping[str, int]) -> list[str]:
    """Required columns that no title names, in alphabetical order."""
    return [c for c in REQUIRED[feed] if c not in places]
