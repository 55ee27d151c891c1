"""Models for odds ratios, strength estimates, risk scoring, text classification and clustering."""
