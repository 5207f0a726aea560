"""Tests for ringbook. All patients, phone numbers and logged requests are synthetic."""
