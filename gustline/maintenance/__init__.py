"""Batch jobs for table maintenance. Each can be interrupted at any point and safely rerun."""
