"""Invoice column names, schemas and status values."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column names of the invoice export, in table order.
INVOICE_NUMBER = "invoiceno"
PO_NUMBER = "pono"
VENDOR = "invoicevendorname"
INVOICE_DATE = "invoicedate"
RECEIVED_DATE = "invoicerecvddate"
PAYER = "payingorg"
STATUS = "invoicestatusdesc"
APPROVED_DATE = "approveddate"
TOTAL = "invoicetotal"
PAID_AMOUNT = "paidamt"
MATCH_STATUS = "invoicematchstatusdesc"
CREATED_DATE = "createdate"
DEPARTMENT = "org"
PROFILE = "distributionprofile"
PROJECT_DESCRIPTION = "projectdesc"
PROJECT_CODE = "projectcode"
ACCOUNT = "fullapliabilityglacct"

FIELDS = (
    INVOICE_NUMBER,
    PO_NUMBER,
    VENDOR,
    INVOICE_DATE,
    RECEIVED_DATE,
    PAYER,
    STATUS,
    APPROVED_DATE,
    TOTAL,
    PAID_AMOUNT,
    MATCH_STATUS,
    CREATED_DATE,
    DEPARTMENT,
    PROFILE,
    PROJECT_DESCRIPTION,
    PROJECT_CODE,
    ACCOUNT,
)
AMOUNT_FIELDS = (TOTAL, PAID_AMOUNT)
DATE_FIELDS = (INVOICE_DATE, RECEIVED_DATE, APPROVED_DATE, CREATED_DATE)

# Sort key for the versions of an invoice; the highest is the latest.
VERSION_FIELDS = ("changed_at", "update_id")

# Status values as they appear in the export. Matching is case- and whitespace-sensitive.
PAID_IN_FULL = "Paid-in-Full"
REJECTED = "Rejected"
EXCEPTION = "Exception"
CANCELLED = "Cancelled"
OPEN = "Open"

FAILED_STATUSES = (REJECTED, EXCEPTION)
TURNOVER_STATUSES = (PAID_IN_FULL, *FAILED_STATUSES)
REFUSED_STATUSES = (REJECTED, CANCELLED)
CLOSED_STATUSES = (PAID_IN_FULL, *REFUSED_STATUSES)
WAITING_STATUSES = (OPEN, "On Hold", EXCEPTION)
PAYABLE_STATUSES = ("Approved", "Partially Paid")
PENDING_STATUSES = (*WAITING_STATUSES, *PAYABLE_STATUSES)
APPROVED_STATUSES = (*PAYABLE_STATUSES, PAID_IN_FULL)
DECIDED_STATUSES = (*APPROVED_STATUSES, *REFUSED_STATUSES)

EXPORT_SCHEMA = StructType([StructField(name, StringType()) for name in FIELDS])
INVOICE_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in AMOUNT_FIELDS else StringType())
        for name in FIELDS
    ]
)
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("arrived_at", TimestampType()),
        *EXPORT_SCHEMA,
    ]
)
EXPORT_LINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)
MESSAGE_LOG_SCHEMA = StructType(
    [
        StructField("log_offset", LongType()),
        StructField("partition_id", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("message_key", StringType()),
        StructField("payload", StringType()),
    ]
)

# The typed invoice schema as a DDL string, for tables that add columns to it.
INVOICE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INVOICE_SCHEMA)
