"""Structured Streaming: continuous landing of chart rows and the outputs derived from them."""
