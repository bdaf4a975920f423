"""Follow-up analyses for the weekly report: where fees are missed, why, and the revenue impact."""
