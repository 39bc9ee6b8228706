"""Fixed schemas of the stored tables, as Spark DDL strings.

Tables are always read with these schemas; nothing is inferred."""

PRODUCT_CATEGORIES = "id bigint, name string, description string"

SUPPLY_PARTNERS = (
    "id bigint, name string, contact_name string, email string, phone string, address string, "
    "city string, state string, pincode string, lead_time_days int, is_active boolean")

CATALOG_PRODUCTS = (
    "id bigint, sku string, name string, description string, category_id bigint, supplier_id bigint, "
    "unit_price decimal(12,2), cost_price decimal(12,2), quantity_in_stock int, reorder_level int, "
    "reorder_quantity int, unit_of_measure string, weight_kg decimal(8,3), is_active boolean, "
    "abc_class string, stock_classification string, created_at timestamp_ntz, updated_at timestamp_ntz")

SALE_RECORDS = (
    "invoice_no string, product_id bigint, quantity_sold int, unit_price decimal(12,2), "
    "total_amount decimal(14,2), discount_pct decimal(5,2), customer_type string, region string, "
    "city string, sale_date date, created_at timestamp_ntz")

TILL_EXPORTS = (
    "source_file string, line_no bigint, invoice_id string, branch string, city string, "
    "customer_type string, gender string, product_line string, unit_price string, quantity string, "
    "tax_5pct string, total string, date string, time string, payment string, cogs string, "
    "gross_margin_percentage string, gross_income string, rating string")

SALES_UPLOADS = (
    "upload_batch string, row_no int, uploaded_at timestamp_ntz, invoice_no string, sku string, "
    "product_name string, product string, quantity string, qty string, unit_price string, price string, "
    "total_amount string, total string, amount string, currency string, sale_date string, date string")

PRODUCT_UPLOADS = (
    "upload_batch string, row_no int, uploaded_at timestamp_ntz, id string, sku string, name string, "
    "product string, product_name string, unit_price string, price string, cost_price string, "
    "cost string, currency string, quantity string, stock string, quantity_in_stock string, "
    "reorder_level string, reorder_quantity string, category_id string, supplier_id string")

PRODUCT_PATCHES = (
    "patch_id bigint, id bigint, seq bigint, created_by bigint, set_fields array<string>, "
    "name string, description string, category_id bigint, supplier_id bigint, "
    "unit_price decimal(12,2), cost_price decimal(12,2), quantity_in_stock int, reorder_level int, "
    "reorder_quantity int, unit_of_measure string, weight_kg decimal(8,3), is_active boolean")

STOCK_UPDATES = (
    "id bigint, seq bigint, quantity_in_stock int, reorder_level int, is_active boolean, "
    "updated_at timestamp_ntz")

STOCK_ALERTS = (
    "id bigint, product_id bigint, alert_type string, severity string, message string, "
    "is_read boolean, is_resolved boolean, created_at timestamp_ntz, resolved_at timestamp_ntz")

CATALOG_REQUESTS = (
    "request_id bigint, action string, product_id bigint, alert_id bigint, "
    "requested_at timestamp_ntz, requested_by bigint, sku string, name string, description string, "
    "category_id bigint, supplier_id bigint, unit_price decimal(12,2), cost_price decimal(12,2), "
    "quantity_in_stock int, reorder_level int, reorder_quantity int, unit_of_measure string, "
    "weight_kg decimal(8,3)")

# Uploaded CSV files with their whole text; kind is sales, products or till.
UPLOADED_FILES = "file_id bigint, file_name string, kind string, uploaded_at timestamp_ntz, content string"

# Name of each stored table and its schema.
TABLES = {
    "product_categories": PRODUCT_CATEGORIES,
    "supply_partners": SUPPLY_PARTNERS,
    "catalog_products": CATALOG_PRODUCTS,
    "sale_records": SALE_RECORDS,
    "till_exports": TILL_EXPORTS,
    "sales_uploads": SALES_UPLOADS,
    "product_uploads": PRODUCT_UPLOADS,
    "product_patches": PRODUCT_PATCHES,
    "stock_updates": STOCK_UPDATES,
    "stock_alerts": STOCK_ALERTS,
    "catalog_requests": CATALOG_REQUESTS,
    "uploaded_files": UPLOADED_FILES,
}

# Clean sales and products files as the till cleaning job saves them (CSV).
CLEAN_SALES_CSV = (
    "invoice_no string, product_id bigint, quantity_sold int, unit_price decimal(12,2), "
    "total_amount decimal(14,2), discount_pct decimal(5,2), customer_type string, city string, "
    "sale_date date")

CLEAN_PRODUCTS_CSV = (
    "id bigint, sku string, name string, category_id bigint, supplier_id bigint, "
    "unit_price decimal(12,2), cost_price decimal(12,2), quantity_in_stock int, reorder_level int, "
    "reorder_quantity int")

# Inventory transaction log rows.
INVENTORY_TRANSACTIONS = (
    "patch_id bigint, product_id bigint, transaction_type string, quantity int, quantity_delta int, "
    "notes string, created_by bigint, seq bigint")

# Enumerations of the stored schema.
ABC_CLASSES = ["A", "B", "C"]
STOCK_CLASSES = ["fast", "slow", "dead"]
CUSTOMER_TYPES = ["retail", "wholesale", "online"]
ALERT_TYPES = ["low_stock", "overstock", "dead_stock", "high_demand", "expiry"]
SEVERITIES = ["info", "warning", "critical"]
DOS_STATUSES = ["critical", "low", "normal", "overstock"]
