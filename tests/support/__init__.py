"""Test helpers: synthetic inputs, pure-Python reference readers and DataFrame assertions."""
