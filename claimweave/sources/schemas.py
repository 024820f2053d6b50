"""Input table schemas and the allowed values of their categorical columns."""

CLAIM_TYPES = ("Auto", "Home", "Health", "Property", "Liability")
CLAIM_STATUSES = ("Pending", "Approved", "Denied", "Under Review")
OPEN_STATUSES = ("Pending", "Under Review")
DEPARTMENTS = ("Auto", "Home", "Health", "Property", "Special Investigations")

SCHEMAS = {
    "claims": """
        claim_id STRING, policyholder_id STRING, claim_type STRING, claim_date DATE,
        incident_date DATE, claim_amount DOUBLE, claim_status STRING, description STRING,
        is_fraud BOOLEAN, adjuster_id STRING, processing_days INT""",
    "policyholders": """
        policyholder_id STRING, name STRING, age INT, address STRING, city STRING, state STRING,
        zip_code STRING, phone STRING, email STRING, policy_start_date DATE,
        is_fraud_ring_member BOOLEAN""",
    "adjusters": """
        adjuster_id STRING, name STRING, department STRING, experience_years INT,
        is_siu_member BOOLEAN""",
    "claim_relationships": "claim_id_1 STRING, claim_id_2 STRING, recorded_at TIMESTAMP",
    "holder_ties": "policyholder_id_1 STRING, policyholder_id_2 STRING, tie_type STRING",
    "service_providers": """
        provider_id STRING, provider_name STRING, provider_type STRING, city STRING, state STRING""",
    "claim_services": """
        service_id BIGINT, claim_id STRING, provider_id STRING, service_date DATE,
        billed_amount DOUBLE""",
    "claim_alerts": """
        alert_id BIGINT, claim_id STRING, alert_source STRING, raised_at TIMESTAMP,
        received_at TIMESTAMP""",
    "claim_updates": """
        update_id BIGINT, sent_at TIMESTAMP, claim_id STRING, policyholder_id STRING,
        claim_type STRING, claim_date STRING, incident_date STRING, claim_amount STRING,
        claim_status STRING, description STRING, is_fraud BOOLEAN, adjuster_id STRING,
        processing_days INT""",
}
