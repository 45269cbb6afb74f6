"""Modelling jobs for incident data: classification, forecasting, location modelling and cluster detection."""
