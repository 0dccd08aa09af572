"""Models trained on referral history: conversion, fraud risk, segmentation, forecasting and anomaly detection."""
