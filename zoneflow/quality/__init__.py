"""Data quality audits and quarantines that trace dropped, duplicated or corrupted rows upstream of the indicators."""
