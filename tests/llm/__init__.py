"""Tests for the corpus operators. All generated text, including the toxic and low-quality examples, is synthetic."""
