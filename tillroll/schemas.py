"""Schemas of the input tables, and the column order and headers of the published tables."""

RAW_LINE_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_ts": "timestamp_ntz",
    "price": "decimal(18,3)",
    "customer_id": "bigint",
    "country": "string",
}

CLEANED_LINE_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "orig_description": "string",
    "customer_id": "bigint",
    "country": "string",
    "quantity": "bigint",
    "price": "decimal(18,3)",
    "invoice_ts": "timestamp_ntz",
    "invoice_date": "date",
    "invoice_time": "string",
    "cancelled_order": "boolean",
    "issue_with_item": "boolean",
    "issue_category": "string",
    "quantity_leq_zero": "boolean",
    "no_description_or_price": "boolean",
    "price_is_credit": "boolean",
}

REPORTING_LINE_TYPES = {**CLEANED_LINE_TYPES, "segment": "string"}

# Maps each column name to the business header used in imported and exported CSV files.
BUSINESS_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "orig_description": "OrigDescription",
    "customer_id": "Customer ID",
    "country": "Country",
    "quantity": "Quantity",
    "price": "Price",
    "invoice_ts": "InvoiceDate",
    "invoice_date": "Date",
    "invoice_time": "Time",
    "cancelled_order": "CancelledOrder",
    "issue_with_item": "IssueWithItem",
    "issue_category": "IssueCategory",
    "quantity_leq_zero": "QuantityLeqZero",
    "no_description_or_price": "NoDescriptionOrPrice",
    "price_is_credit": "PriceIsCredit",
    "days_since_last_purchase": "DaysSinceLastPurchase(R)",
    "recency": "Recency",
    "number_of_orders": "NumberOfOrders(F)",
    "frequency": "Frequency",
    "total_spent": "TotalSpent(M)",
    "monetary": "Monetary",
    "rfm_score": "RFMScore",
    "segment": "Segment",
}

MONEY_TYPE = "decimal(38,3)"


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


TABLE_SCHEMAS = {
    "invoice_lines": to_ddl(RAW_LINE_TYPES),
    "invoice_feed": to_ddl(
        {"message_id": "bigint", "sent_at": "timestamp_ntz", **RAW_LINE_TYPES}
    ),
    "invoice_csv": "file_name string, line_no bigint, raw_text string",
    "description_rules": "rule_id bigint, rule_kind string, stock_code string, description string",
    "description_merges": "merge_id bigint, old_text string, new_text string",
    "product_labels": "label_id bigint, stock_code string, category string",
    "note_labels": "note_id bigint, note_text string, category string",
}
