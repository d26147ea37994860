"""Data quality: audits of rows retained, dropped and modified by loads, and source consistency checks."""
