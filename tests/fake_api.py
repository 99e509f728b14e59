"""A made-up paged API for tests: 1,234 invented payment records for any state."""

TOTAL = 1234


def record(i: int) -> dict:
    return {"covered_recipient_profile_id": str(100 + i % 37), "covered_recipient_type": "Covered Recipient Physician",
            "recipient_state": "WV", "covered_recipient_specialty_1": "Medical Doctors|Family Practice",
            "applicable_manufacturer_or_applicable_gpo_making_payment_name": f"Payer {i % 5}",
            "total_amount_of_payment_usdollars": f"{i % 90 + 0.5:.2f}",
            "nature_of_payment_or_transfer_of_value": "Food and Beverage", "program_year": "2022",
            "record_id": str(i)}


def fetch(url, params, timeout):
    offset, limit = int(params["offset"]), int(params["limit"])
    # short pages on purpose: the reader must advance by the rows received
    stop = min(offset + min(limit, 137), TOTAL)
    return {"count": TOTAL, "results": [record(i) for i in range(offset, stop)]}
