"""Analyses on top of the staging models: loyalty, client value, services, referrals and data audits."""
