SELECT account_id,
  'Account ' || account_id || ': balance=' || printf('%.2f', round_even(balance, 2)) || ', status=' ||
  coalesce(status, 'active') || ', type=' || coalesce(account_type, 'checking') AS line
FROM bank_accounts
