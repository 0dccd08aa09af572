"""Management reports on the referral programme: channels, clubs, members and sales leads."""
