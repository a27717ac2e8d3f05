"""Reporting marts: small summary tables built from consultations, doctors and hospitals."""
