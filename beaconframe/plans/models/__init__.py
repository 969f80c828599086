"""Models for enrollment propensity, churn, usage segmentation and the add-on's treatment effect."""
