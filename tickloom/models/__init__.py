"""Models trained on bars to put price anomalies into context."""
